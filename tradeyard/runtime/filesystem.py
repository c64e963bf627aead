"""Path and control file utilities for Hadoop-compatible filesystems. Does not handle row data."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tradeyard.errors import InvalidRequest

# Spark's naming rules for key=value partition folders: the null placeholder and escaped characters.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_MAX_CONTROL_FILE_BYTES = 256 << 20
_LINE_READING_CLASSES = (
    "org.apache.hadoop.io.compress.CompressionCodecFactory",
    "java.io.InputStreamReader",
    "java.io.BufferedReader",
)


def join(folder: str, *segments: str) -> str:
    """Join path segments with ``/``, the URI separator on every platform."""
    return "/".join([folder.rstrip("/"), *segments])


def build_partition_path(root: str, partition_spec: Mapping[str, str | None]) -> str:
    """Return the Hive-style partition path for ``partition_spec``, given outermost key first."""

    def escape(text: str) -> str:
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    segments = [
        f"{escape(key)}={escape(value or _NULL_PARTITION_VALUE)}"
        for key, value in partition_spec.items()
    ]
    return join(root, *segments)


def parse_partition_values(relative_path: str) -> tuple[str | None, ...]:
    """Parse the partition values from a file path relative to the dataset root."""
    values = [segment.partition("=")[2] for segment in relative_path.split("/")[:-1]]
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in values
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalised form of ``path`` with its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden folders directly under ``folder``."""
    statuses = _iter_visible_entries(spark, folder)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, including hidden ones."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def iter_part_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the non-empty part files under ``folder``, including in hidden folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        path = status.getPath()
        if status.isDirectory():
            yield from iter_part_files(spark, path.toString())
        elif path.getName().startswith("part-") and status.getLen() > 0:
            yield path.toString()


def find_any_data_file(spark: SparkSession, path: str) -> str | None:
    """Return one non-empty data file at or under ``path``, without a full recursive listing."""
    for status in _iter_visible_entries(spark, path):
        child_path = status.getPath().toString()
        if status.isDirectory():
            if data_file := find_any_data_file(spark, child_path):
                return data_file
        elif status.getLen() > 0:
            return child_path
    return None


def require_disjoint_paths(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise ``InvalidRequest`` if any target path overlaps the source path.

    A target inside the source would be re-ingested by the next run, and overwriting a target that
    contains the source would destroy the input.
    """
    source_prefix = join(qualify_path(spark, source), "")
    for target in targets:
        target_prefix = join(qualify_path(spark, target), "")
        if target_prefix.startswith(source_prefix) or source_prefix.startswith(
            target_prefix
        ):
            raise InvalidRequest(f"the target {target} overlaps the source {source}")


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 control file."""
    return read_bytes(spark, path, _MAX_CONTROL_FILE_BYTES).decode()


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read an entire file, raising ``InvalidRequest`` if it exceeds ``max_bytes``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise InvalidRequest(f"{path} has more than {max_bytes} bytes")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first non-blank line of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory, stream_reader, buffered_reader = (
        getattr(spark._jvm, name) for name in _LINE_READING_CLASSES
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    with closing(
        buffered_reader(
            stream_reader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        )
    ) as reader:
        while (line := reader.readLine()) is not None:
            if max(line := line.removeprefix("\ufeff"), default=" ") > " ":
                return line
    return None


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small control file atomically, so that readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the filesystem supports native file concatenation, as HDFS does."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate_files(spark: SparkSession, sources: Sequence[str], path: str) -> None:
    """Concatenate ``sources`` into a new file in the same folder, removing the originals.

    The sources must be non-empty files written by the caller.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    source_paths = spark.sparkContext._gateway.new_array(
        _get_hadoop_path_class(spark), len(sources)
    )
    for index, source in enumerate(sources):
        source_paths[index] = _get_hadoop_path_class(spark)(source)
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, source_paths)


def move_file(spark: SparkSession, source: str, path: str) -> None:
    """Move a file written by the caller to its final path, creating parent folders as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_hadoop_path_class(spark)(source), hadoop_path):
        raise OSError(f"cannot move {source} to {path}")


def remove_work_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a work folder. Use only on folders the caller wrote during this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _iter_visible_entries(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Yield the entries visible to Spark's readers, skipping markers, checksums and work folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise InvalidRequest(f"{path} does not exist")
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(".") and (not name.startswith("_") or "=" in name):
            yield status

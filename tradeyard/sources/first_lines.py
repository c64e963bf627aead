"""Read the first line of each file in a dataset without a full scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tradeyard.runtime import filesystem
from tradeyard.runtime.session import clone_session, run_concurrently

# Up to this many files, reading on the driver is faster than launching a Spark job.
FEW_FILES = 256

_ONE_FILE_PER_PARTITION = {
    "spark.sql.files.maxPartitionBytes": str(1 << 40),
    "spark.sql.files.openCostInBytes": str(1 << 40),
    "spark.sql.files.maxPartitionNum": str((1 << 31) - 1),
}


def group_files_by_first_line(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Group the files at or under ``paths`` by their first non-blank line.

    The result holds one path per file, like the file index that Spark keeps for any scan.
    """
    globs = [filesystem.escape_glob(path) for path in paths]
    file_uris = spark.read.text(globs, recursiveFileLookup=True).inputFiles()
    if len(file_uris) <= FEW_FILES:
        read_tasks = [
            partial(filesystem.first_line, spark, unquote(uri)) for uri in file_uris
        ]
        first_lines = zip(file_uris, run_concurrently(spark, *read_tasks))
    else:
        session = clone_session(spark, _ONE_FILE_PER_PARTITION)
        lines_df = session.read.text(globs, recursiveFileLookup=True)
        non_blank_df = lines_df.filter(col("value").rlike(r"[^\x00-\x20]"))
        # Only the RDD API can stop reading a partition after its first row.
        lines_rdd = non_blank_df.select("_metadata.file_path", "value").rdd
        first_lines = lines_rdd.mapPartitions(lambda rows: islice(rows, 1)).collect()

    files_by_line = defaultdict(list)
    for uri, line in sorted(first_lines):
        if line is not None:
            files_by_line[line].append(unquote(uri))
    return dict(files_by_line)

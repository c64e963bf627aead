from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import list_data_files, make_df, write_files
from tradeyard.errors import InvalidRequest
from tradeyard.runtime import filesystem
from tradeyard.runtime.journal import Journal
from tradeyard.runtime.session import run_concurrently, session_settings
from tradeyard.runtime.workspace import materialize, get_checkpoint_dir, stored


def test_journal_preserves_record_order_across_instances(spark, target):
    assert Journal(spark, target).latest() is None
    for number in range(9):
        Journal(spark, target).append({"number": number})
        assert Journal(spark, target).latest() == {"number": number}


def test_atomic_create_does_not_overwrite_existing_file(spark, target):
    filesystem.create_text_atomically(spark, target, "først")
    with pytest.raises(FileExistsError):
        filesystem.create_text_atomically(spark, target, "second")
    assert filesystem.read_text(spark, target) == "først"


@pytest.mark.parametrize(
    "other", ["/data/in", "/data/in/out", "/data", "file:/data/x/../in/out/"]
)
def test_rejects_overlapping_paths(spark, other):
    filesystem.require_disjoint_paths(spark, "/data/in", "/data/inner")
    with pytest.raises(InvalidRequest, match="overlaps"):
        filesystem.require_disjoint_paths(spark, "/data/in", other)


def test_data_file_search_ignores_marker_hidden_and_empty_files(spark, tmp_path):
    directory = write_files(
        tmp_path, {"_SUCCESS": "x", ".hidden": "x", "_work/a": "x", "empty": ""}
    )
    assert filesystem.find_any_data_file(spark, directory) is None
    write_files(tmp_path, {"_key=1/data": "x"})
    assert filesystem.find_any_data_file(spark, directory).endswith("_key=1/data")


def test_partition_paths_match_spark_escaping(spark, target):
    ascii_chars = "".join(map(chr, range(1, 128)))
    values = [ascii_chars[:40], ascii_chars[40:], "Ærø", None]
    make_df(spark, "key string, n int", [(value, 1) for value in values]).write.parquet(
        target, partitionBy="key"
    )
    expected = {
        filesystem.build_partition_path(target, {"key": value}) for value in values
    }
    assert {str(file.parent) for file in list_data_files(target)} == expected


def test_session_settings_are_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "tradeyard.made.up": "x"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = filesystem.qualify_path(spark, get_checkpoint_dir(spark))
    files = [
        filesystem.qualify_path(spark, file)
        for file in materialize(spark.range(3)).inputFiles()
    ]
    assert files and all(file.startswith(checkpoint_dir) for file in files)


def test_stored_copy_is_deleted_on_context_exit(spark):
    with stored(spark.range(3)) as stored_df:
        temp_dir = Path(stored_df.inputFiles()[0].removeprefix("file://")).parent
        assert temp_dir.exists()
    assert not temp_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    with pytest.raises(InvalidRequest, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_overlapping_session_settings_apply_until_last_context_exits(spark):
    conf_key = "tradeyard.test.setting"
    first, second = (session_settings(spark, {conf_key: value}) for value in ("1", "2"))
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == "2"
    second.__exit__(None, None, None)
    assert spark.conf.get(conf_key, None) is None

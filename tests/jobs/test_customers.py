from pathlib import Path

from tests.support import assert_rows_equal, list_data_files, write_files
from tradeyard.jobs.customers import customers_to_state_city_folders


def test_overwrites_all_existing_partitions(spark, tmp_path, target):
    old_source_dir = write_files(
        tmp_path / "old", {"a.json": '[{"address": {"state": "ZZ"}}]'}
    )
    customers_to_state_city_folders(spark, old_source_dir, target, whole_files=True)

    record = '{"last_name": " Berg", "address": {"state": "01", "city": "Æ/ø", "zip": "012"}}\n'
    new_source_dir = write_files(
        tmp_path / "new", {"a.json": record * 2 + '{"first_name": ""}'}
    )
    flattened_df = customers_to_state_city_folders(spark, new_source_dir, target)
    assert_rows_equal(
        flattened_df, [(None, " Berg", None, "012", "01", "Æ/ø")] * 2 + [(None,) * 6]
    )
    assert len(list_data_files(Path(target, "state=01", "city=Æ%2Fø"))) == 1
    assert not Path(target, "state=ZZ").exists()

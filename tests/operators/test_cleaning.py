from datetime import UTC, datetime
from uuid import UUID

from tests.support import assert_rows_equal, make_df, collect_rows
from tradeyard.operators.cleaning import clean_columns, with_uuid, with_load_metadata


def test_cleans_only_specified_columns(spark):
    schema = "note string, day string, amount string, code string"
    rows = [(" a ", " 03-07-2021", " 1 ", " EUR"), ("", "00-05-2021", " ", " ")]
    df = make_df(spark, schema, rows)
    cleaned_df = clean_columns(df, trim=["amount"], codes=["code"], dates=["day"])
    assert_rows_equal(
        cleaned_df, [(" a ", datetime(2021, 7, 3), "1", "EUR"), ("", None, "", None)]
    )


def test_uuids_are_unique_across_rows_and_loads_but_stable_on_recomputation(spark):
    df = with_uuid(spark.range(500), "key")
    ids = {UUID(key) for _, key in collect_rows(df)}
    assert len(ids) == 500
    assert ids == {UUID(key) for _, key in collect_rows(df.select("*"))}
    assert ids.isdisjoint(
        UUID(key) for _, key in collect_rows(with_uuid(spark.range(500), "key"))
    )


def test_all_rows_share_the_same_load_metadata(spark):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    [(source, loaded_at)] = collect_rows(
        with_load_metadata(spark.range(100), "desk").drop("id").distinct()
    )
    assert source == "desk" and loaded_at >= start_time

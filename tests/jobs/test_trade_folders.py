from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    list_data_files,
    collect_rows,
    work_done,
    write_files,
    write_tables,
)
from tests.trade_files import HEADER
from tradeyard.errors import InvalidRequest
from tradeyard.jobs.trade_folders import (
    OutputFolder,
    read_trade_day,
    rebalance_trades,
    store_trades_by_day,
    trades_to_csv_folder,
    trades_to_folders,
    transform_trades_to_named_folders,
)
from tradeyard.sources.tables import load_table


def test_unpartitioned_output_has_requested_number_of_equal_sized_files(
    spark, tmp_path, target
):
    line = "g,FXSPOT, 1.005, EUR,00-00-2021,009,x\n"
    source_dir = write_files(tmp_path / "in", {"a.csv": HEADER + line * 40})
    output_df = trades_to_csv_folder(spark, source_dir, target, files=4)
    assert_rows_equal(
        output_df, [("FXSPOT", Decimal("1.01"), " EUR", "00-00-2021", 9, None)] * 40
    )
    assert [len(file.read_text().splitlines()) for file in list_data_files(target)] == [
        11
    ] * 4


def test_partitions_by_raw_currency_value(spark, trade_files, target):
    assert_rows_equal(
        trades_to_folders(spark, trade_files, target),
        [
            ("EUR", 2, Decimal("200.02"), 2, 2),
            (" EUR", 1, Decimal(50), 1, 0),
            ("EURO", 1, Decimal(-10), 1, 1),
            ("DKK", 1, None, 0, 0),
            (None, 1, None, 0, 0),
        ],
    )


def test_partitions_by_date_then_currency_and_omits_partition_columns_from_files(
    spark, trade_files, target
):
    trades_to_folders(spark, trade_files, target, ["trade_date", "ccy"])
    [file] = list_data_files(Path(target, "trade_date=03%2F07%2F2021", "ccy=EURO"))
    assert file.read_text() == "trade_type,amount,trader_id,cpty_id\nFXFWD,-10.00,2,6\n"


def test_read_trade_day_scans_only_matching_partitions(spark, tmp_path, target):
    partition_keys = [
        (" 15/06", "DKK "),
        ("15/06", "dkk"),
        ("15/06", ""),
        ("16/06", "DKK"),
    ]
    rows = [
        {"line_id": n, "trade_date": day, "ccy": ccy}
        for n, (day, ccy) in enumerate(partition_keys)
    ]
    store_trades_by_day(spark, write_tables(tmp_path / "data", fx_trades=rows), target)

    day_df = read_trade_day(spark, target, "15/06")
    assert_rows_equal(
        day_df.select("line_id", "ccy"), [(0, "DKK"), (1, "dkk"), (2, None)]
    )
    dkk_df = read_trade_day(spark, target, "15/06", "DKK")
    assert_rows_equal(dkk_df, [(0, "15/06", "DKK", None)])
    assert (len(day_df.inputFiles()), len(dkk_df.inputFiles())) == (3, 1)
    assert_rows_equal(read_trade_day(spark, target, "*"), [])


@pytest.mark.parametrize("slices", [6, 7])
def test_rebalance_creates_even_partitions_and_preserves_row_count(
    spark, data_dir, target, slices
):
    sizes = collect_rows(rebalance_trades(spark, data_dir, target, slices))
    trades_df = load_table(spark, data_dir, "fx_trades")
    before = [(name, count) for stage, name, count in sizes if stage == "before"]
    assert_rows_equal(trades_df.groupBy("file_name").count(), before)
    after = {name: count for stage, name, count in sizes if stage == "after"}
    assert (
        set(after) == set(map(str, range(slices)))
        and sum(after.values()) == trades_df.count()
    )
    assert max(after.values()) - min(after.values()) <= 1
    assert len(list_data_files(target)) == (slices if trades_df.count() else 1)


def test_rebalance_preserves_rows_and_shuffles_less_than_input_size(
    spark, tmp_path, target
):
    trade_types = [None, "", " FX\nSPOT ", "æ😀"]
    rows = [
        (n, "a.csv", None, f"g{n}", trade_types[n % 4], str(n % 97), "EUR")
        for n in range(30_001)
    ]
    data_dir = write_tables(tmp_path / "in", fx_trades=rows)
    with work_done(spark) as metrics:
        rebalance_trades(spark, data_dir, target)
    assert (
        0
        < metrics["bytes_shuffled"]
        < Path(data_dir, "fx_trades.parquet").stat().st_size
    )
    assert_rows_equal(
        spark.read.parquet(target),
        collect_rows(load_table(spark, data_dir, "fx_trades")),
    )


def test_custom_transform_is_applied_before_write(spark, trade_files, target):
    def filter_eur_trades(inputs):
        return {"euros": inputs["trades"].filter("ccy = 'EUR'")}

    output_df = trades_to_csv_folder(
        spark, trade_files, target, transform=filter_eur_trades
    )
    assert_rows_equal(output_df.select("ccy"), [("EUR",)] * 2)


def test_each_named_output_uses_its_own_partitioning(spark, trade_files, tmp_path):
    counterparties_df = spark.range(5, 6).selectExpr(
        "id AS cpty_id", "'North' AS region"
    )
    known_output = OutputFolder("known", str(tmp_path / "known"), ["region", "ccy"])
    with pytest.raises(InvalidRequest, match="other"):
        invalid_output = OutputFolder("other", str(tmp_path / "other"))
        transform_trades_to_named_folders(
            spark, trade_files, counterparties_df, [known_output, invalid_output]
        )
    assert not (tmp_path / "known").exists()

    unknown_output = OutputFolder("unknown", str(tmp_path / "unknown"))
    transform_trades_to_named_folders(
        spark, trade_files, counterparties_df, [known_output, unknown_output]
    )
    output_dirs = {
        str(file.parent.relative_to(tmp_path)) for file in list_data_files(tmp_path)
    }
    assert output_dirs == {"known/region=North/ccy=EUR", "unknown"}

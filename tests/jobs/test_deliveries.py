from tests.support import assert_rows_equal, write_files
from tradeyard.jobs.deliveries import load_mixed_csv_deliveries
from tradeyard.plans.parameters import resolve_parameters


def test_loads_mixed_dialects_and_keeps_raw_rejected_records(spark, tmp_path, target):
    # The extra field and the unclosed quote are synthetic test data.
    desk_files = {"a.csv": 'line_id,amount,trade_type\r\n1,5,"FX\r\n2,1,500,FX\r\n'}
    ledger_files = {
        "a.csv": "ccy;line_id\n'it''s;\nEUR';3\n",
        "b.csv": "line_id;guid\n4;'open\n5;g\n",
    }
    deliveries = [
        {
            "name": "desk",
            "source": write_files(tmp_path / "desk", desk_files),
            "quote": "",
        },
        {"name": "ledger", "source": write_files(tmp_path / "ledger", ledger_files)}
        | {"separator": ";", "quote": "'", "multiline": True},
    ]
    params = {"deliveries": deliveries, "target": target}
    loaded_df = load_mixed_csv_deliveries(
        spark, **resolve_parameters(spark, load_mixed_csv_deliveries, params)
    )
    assert_rows_equal(
        loaded_df.filter("NOT is_rejected").select(
            "line_id", "guid", "trade_type", "amount", "ccy"
        ),
        [
            (1, None, '"FX', "5", None),
            (3, None, None, None, "it's;\nEUR"),
            (5, "g", *[None] * 3),
        ],
    )
    rejected_df = loaded_df.filter("is_rejected AND amount IS NULL")
    assert_rows_equal(
        rejected_df.selectExpr(
            "delivery", "line_id", "right(source_file, 5)", "raw_record"
        ),
        [("desk", 2, "a.csv", "2,1,500,FX"), ("ledger", 4, "b.csv", "4;'open")],
    )

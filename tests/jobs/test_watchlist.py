from tests.support import assert_rows_equal, list_data_files, make_df, write_files
from tradeyard.jobs.watchlist import apply_watchlist_changes, fill_blank_cells


def test_forward_fill_adds_row_numbers_and_preserves_order(spark, tmp_path, target):
    files = {"1.csv": '7,,"a, b"\n,01,N/A\n', "2.csv": ",,  \n8,NaN,\n"}
    fill_blank_cells(spark, write_files(tmp_path / "in", files), target)
    lines_per_file = [file.read_text().splitlines() for file in list_data_files(target)]
    assert {lines[0] for lines in lines_per_file} == {"row_no,c0,c1,c2"}
    data_lines = [line for lines in lines_per_file for line in lines[1:]]
    assert data_lines == ['0,7,,"a, b"', '1,7,01,"a, b"', "2,7,01,  ", "3,8,01,  "]


def test_change_records_replace_or_delete_entities_across_loads(spark, target):
    def apply_changes(*rows):
        schema = (
            "line_id bigint, c0 string, c1 string, c4 string, c10 string, c12 string"
        )
        return apply_watchlist_changes(spark, make_df(spark, schema, rows), target)

    apply_changes(
        (11, "a", "new", "Active", "Berg"), (12,), (13, "b", "new"), (14, "c", "new")
    )
    # Line numbering restarts in each file.
    second_load = [
        (1, "a", "upd"),
        (2, None, None, "Ignored"),
        (3, "b", "del"),
        (4, "x", "del"),
    ]
    expected = [("a", 1, 2, None, None, None), ("c", 14, 1, None, None, None)]
    assert_rows_equal(apply_changes(*second_load), expected)
    assert_rows_equal(apply_changes(*second_load), expected)

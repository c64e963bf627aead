from itertools import product

from tests.support import assert_rows_equal
from tradeyard.jobs.layout_timings import READ_BENCHMARKS, compare_layout_timings
from tradeyard.sources.tables import load_table


def test_benchmarks_every_layout_and_writer_count(spark, awkward_dir, target):
    compare_layout_timings(spark, awkward_dir, target, writer_counts=[2, 3])
    timings_df = spark.read.parquet(target)
    layouts = ("flat", "partitioned", "compacted", "bucketed")
    row_count = load_table(spark, awkward_dir, "fx_trades").count()
    assert_rows_equal(
        timings_df.filter("seconds > 0").select(
            "layout", "writers", "step", "row_count"
        ),
        product(layouts, [2, 3], ["write", *READ_BENCHMARKS], [row_count]),
    )
    file_counts = dict(
        timings_df.filter("writers = 3").select("layout", "file_count").collect()
    )
    assert (
        file_counts["flat"] == 3
        and file_counts["compacted"] < file_counts["partitioned"]
    )

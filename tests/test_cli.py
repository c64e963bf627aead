import json
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest

import tradeyard
from tests.support import assert_rows_equal, snapshot_files, write_tables
from tradeyard.cli import EXIT_CHECK_FAILED, EXIT_INVALID_REQUEST, main
from tradeyard.jobs.currency_report import nightly_steps
from tradeyard.plans.parameters import parse_parameters
from tradeyard.registry import JOBS
from tradeyard.sources.tables import get_table_path


def test_lists_jobs_without_starting_spark():
    command = [sys.executable, "-m", "tradeyard", "jobs"]
    repo_root = Path(tradeyard.__file__).parents[1]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, check=True
    )
    assert [line.split()[0] for line in result.stdout.splitlines()] == list(JOBS)


def test_every_job_supports_description_and_parameter_parsing(capsys):
    for name, job in JOBS.items():
        assert main(["jobs", name]) == 0 and parse_parameters(job, {}) == {}
    assert "  files: int = 10" in capsys.readouterr().out


def test_job_accepts_string_and_json_parameters(spark, awkward_dir, target):
    parameters = [
        f"data_dir={awkward_dir}",
        "groups=[]",
        'aggregates=[["trader_id", "min"]]',
    ]
    assert (
        main(
            ["run", "aggregate_trades_by_spec", *parameters, "--output", target], spark
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(target), [(17,)])


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job"],
        ["run", "merge_files", "source=somewhere"],
        ["run", "merge_files", "somewhere"],
        ["run", "merge_files", "source=a", "target=b", "files=several"],
        ["sequence", "no-such-plan.json", "--state-dir", "state"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    assert main(arguments) == EXIT_INVALID_REQUEST


def test_rejects_json_parameter_with_missing_fields(spark, target, capsys):
    arguments = [
        "run",
        "stream_latest_quotes",
        'inbox={"folder": "quotes"}',
        f"target={target}",
    ]
    assert main(arguments, spark) == EXIT_INVALID_REQUEST
    assert "state_dir" in capsys.readouterr().err


def test_failed_data_quality_check_returns_distinct_exit_code(spark, awkward_dir):
    job_name = "route_trades_to_listed_currencies"
    arguments = ["run", job_name, f"data_dir={awkward_dir}", "strict=true"]
    assert main(arguments, spark) == EXIT_CHECK_FAILED


def test_nightly_plan_resumes_after_stop(
    spark, trade_files, tmp_path, target, state_dir
):
    data_dir = write_tables(tmp_path / "data", erasure_requests=[(1, "guid", "g1")])
    steps = nightly_steps(
        trade_files, get_table_path(data_dir, "erasure_requests"), target
    )
    plan_path = tmp_path / "nightly.json"
    plan_path.write_text(json.dumps([vars(step) for step in steps]))
    command = ["sequence", str(plan_path), "--state-dir", state_dir]

    assert main([*command, "--stop-after", "delete"], spark) == 0
    files_before_resume = snapshot_files(target)
    assert not Path(target, "report").exists()
    assert main(command, spark) == 0
    assert files_before_resume.items() <= snapshot_files(target).items()
    assert_rows_equal(
        spark.read.parquet(f"{target}/report"),
        [
            ("EUR", 1, Decimal(50)),
            ("EURO", 1, Decimal(-10)),
            ("DKK", 1, None),
            (None, 1, None),
        ],
    )

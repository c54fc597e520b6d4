from datetime import date

import pytest

from plantflow.entities import RUNS
from plantflow.plans.exports import RunExports
from plantflow.sources.exports import parse_export_lines, read_export_files
from tests.factory import export_line, to_dataframe
from tests.support import InjectedFailure, assert_same_rows, outage, values

LEAP_DAY = date(2024, 2, 29)

# Synthetic input lines, most of them intentionally invalid, mapped to their expected values and status.
LINES = {
    "1,2,3,4,2024-02-29": (1, 2, 3, 4, LEAP_DAY, "ok"),
    " +01 ,,-3, ,2024-02-29Tnoon": (1, None, -3, None, LEAP_DAY, "ok"),
    "1,2,2147483648,4,2024-02-29": (1, 2, None, 4, LEAP_DAY, "bad_value"),
    "1,\t2,3.0,４,2024-02-29": (1, None, None, None, LEAP_DAY, "bad_value"),
    "1,2,3,4,2023-02-29": (1, 2, 3, 4, None, "bad_value"),
    "1,2,3,4,2024-2-29": (1, 2, 3, 4, None, "bad_value"),
    "1,2,3,4,0000-01-01": (1, 2, 3, 4, None, "bad_value"),
    "1;2;3;4;2024-02-29": (None, None, None, None, None, "malformed"),
    "1,2,3,4,2024-02-29,": (None, None, None, None, None, "malformed"),
}


def test_parses_values_and_status_for_each_data_line(spark):
    raw_lines = [*LINES, None, "", "   ", ",".join(RUNS.columns)]
    parsed_df = parse_export_lines(
        to_dataframe(
            spark,
            *(
                export_line(line_number, line)
                for line_number, line in enumerate(raw_lines)
            )
        )
    )
    assert_same_rows(
        parsed_df.select("raw_line", *RUNS.columns, "status"),
        [(line, *LINES[line]) for line in LINES],
    )


def test_text_files_are_split_into_loaded_rows_and_rejected_lines(
    spark, lake, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "press.csv").write_text(
        ",".join(RUNS.columns) + "\r\n1,2,3,4,2024-02-29\r\n1,2\r\n"
    )
    run_exports = RunExports(lake)
    run_exports.load(read_export_files(spark, str(export_dir)))
    loaded_df = run_exports.loaded.read()
    rejected_df = run_exports.rejected.read()
    assert_same_rows(
        loaded_df.dropna().select("file_name", "run_date"), [("press.csv", LEAP_DAY)]
    )
    assert_same_rows(
        rejected_df.select("file_name", "raw_line", "status"),
        [("press.csv", "1,2", "malformed")],
    )


def test_reloading_file_replaces_its_rows_and_preserves_other_files(
    spark, lake, tmp_path
):
    run_exports = RunExports(lake)

    def write_and_load(file_name, content):
        (tmp_path / file_name).write_text(content)
        run_exports.load(read_export_files(spark, str(tmp_path / file_name)))

    write_and_load("press.csv", "1,1,1,1,\n2;1;1;1;\n")
    write_and_load("lathe.csv", "3,1,1,1,\n")
    write_and_load("lathe.csv", "3,1,1,1,\n")
    assert (
        values(run_exports.loaded.read(), "production_run_id") == [1, 3]
        and run_exports.rejected.read().count() == 1
    )
    with outage("append", "ops_export_files"), pytest.raises(InjectedFailure):
        write_and_load("press.csv", "1,1,1,1,\n2,1,1,1,\n")
    write_and_load("press.csv", "1,1,1,1,\n2,1,1,1,\n")
    assert (
        values(run_exports.loaded.read(), "production_run_id") == [1, 2, 3]
        and run_exports.rejected.read().isEmpty()
    )

import json

import pytest

from plantflow.cli import main
from plantflow.jobs import LAKEHOUSE_JOBS, REPORTS, WAREHOUSE_JOBS
from tests.factory import change, to_dataframe, order, plant, product, run, write_folder
from tests.support import outage, values


@pytest.fixture
def config(lake, tmp_path):
    records = [plant(), product(), order(), order(2, end=None), run(), change()]
    settings = {
        "environment": "test",
        "source": {
            "kind": "folder",
            "location": write_folder(tmp_path / "source", records),
        },
        "lakehouse": {"name": lake.name, "location": lake.location},
        "warehouse": {
            "name": f"{lake.name}_warehouse",
            "location": str(tmp_path / "warehouse"),
        },
        "quarantine_undecided": True,
    }
    path = tmp_path / "pipeline.json"
    path.write_text(json.dumps(settings))
    return ["--config", str(path)]


def test_list_command_describes_all_jobs(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(name in output for name in REPORTS | LAKEHOUSE_JOBS | WAREHOUSE_JOBS)
    assert "top_scrap_products [products=5]" in output


def test_failed_run_resumes_and_feeds_downstream_jobs_and_streams(
    spark, lake, config, tmp_path, caplog, capsys
):
    with outage("overwrite", "gold_quality_daily"):
        assert main(["run", *config]) == 1
    run_id = caplog.messages[-1].split()[-1]
    assert main(["run", *config, "--resume", run_id]) == 0
    assert values(
        spark.table(f"{lake.name}_warehouse.vw_production_kpi_daily"), "scrap_rate"
    ) == [0.1]

    capsys.readouterr()
    assert main(["history", *config]) == 0
    assert run_id in capsys.readouterr().out
    assert main(["rules", *config]) == 0
    assert capsys.readouterr().out.count("silver_") == 12

    assert (
        main(
            [
                "job",
                "star_schema_validation",
                *config,
                "--output",
                str(tmp_path / "faults"),
            ]
        )
        == 0
    )
    assert (
        values(spark.read.parquet(str(tmp_path / "faults")), "violations") == [0] * 15
    )
    assert main(["job", "silver_workorders_quarantine", *config]) == 0
    assert values(lake.table("silver_workorders_quarantine").read(), "dq_reason") == [
        "Unknown"
    ]
    assert main(["job", "workorder_history", *config]) == 0
    assert lake.table("workorder_history").read().count() == 1

    to_dataframe(spark, run(2, actual=8)).write.parquet(
        str(tmp_path / "landing" / "productionruns")
    )
    assert (
        main(
            [
                "stream",
                "production_totals",
                *config,
                "--landing",
                str(tmp_path / "landing"),
            ]
        )
        == 0
    )
    assert values(lake.table("gold_production_live").read(), "total_actual_qty") == [8]
    assert (
        main(["compact", "production_totals", *config])
        == main(["compact", "gold_production_daily", *config])
        == 0
    )
    assert values(lake.table("gold_production_live_batches").read(), "batch") == [
        "compacted"
    ]
    assert main(["compact", "bronze_plants", *config]) == 2

    assert main(["bronze", *config, "--date", "2024-04-01"]) == 0
    capsys.readouterr()
    assert main(["unused", *config]) == 0
    assert "versions/bronze_plants/rows_" in capsys.readouterr().out


def test_exports_command_ingests_files_into_bronze(lake, config, tmp_path):
    (tmp_path / "press.csv").write_text("7,1,50,5,2024-01-02\n")
    assert main(["exports", str(tmp_path / "*.csv"), *config]) == 0
    assert values(lake.table("bronze_run_exports").read(), "production_run_id") == [7]


def test_report_accepts_parameters_and_writes_full_output(
    spark, small_folder, tmp_path
):
    output_path = str(tmp_path / "report")
    command = [
        "report",
        "top_scrap_products",
        "--source",
        small_folder,
        "--set",
        "products=2",
        "--output",
        output_path,
    ]
    assert main(command) == 0
    assert set(values(spark.read.parquet(output_path), "scrap_rank")) == {1, 2}


@pytest.mark.parametrize("parameter", ["prodcts=2", "products=two"])
def test_invalid_parameter_error_lists_valid_parameters(
    spark, small_folder, capsys, parameter
):
    assert (
        main(
            [
                "report",
                "top_scrap_products",
                "--source",
                small_folder,
                "--set",
                parameter,
            ]
        )
        == 2
    )
    assert "['products']" in capsys.readouterr().err

"""Test each stream with an initial batch, a restart before the checkpoint commit, and late-arriving data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plantflow.entities import INSPECTIONS, RUNS, WORK_ORDERS
from plantflow.layers import BatchLayers, Layers, StoredLayers, open_layers
from plantflow.operators.joins import narrow_parent
from plantflow.plans.order_changes import OrderBook
from plantflow.session import session_settings
from plantflow.sources.base import FrameSource
from plantflow.storage.scratch import materialize
from plantflow.storage.versions import Version
from plantflow.streaming.ingest import BronzeStream, InspectionStream
from plantflow.streaming.landing import CheckpointLost, Landing
from plantflow.streaming.matching import InspectionMatchStream
from plantflow.streaming.upserts import (
    LatestStockStream,
    OrderChangeStream,
    ProductionTotalsStream,
    QualityAlertStream,
)
from tests.factory import (
    InMemorySource,
    timestamp_at,
    change,
    day,
    to_dataframe,
    inspection,
    order,
    plant,
    product,
    reading,
    run,
)
from tests.support import assert_same_rows, physical_plan, values


@pytest.fixture
def layers(spark):
    return Layers(InMemorySource(spark, plant(), product(), order(), run()))


@pytest.fixture
def deliver(spark, tmp_path):
    landing = Landing(str(tmp_path / "landing"))

    def land_and_process(stream, *records):
        for entity in {entity for entity, _ in records}:
            df = to_dataframe(
                spark, *(record for record in records if record[0] is entity)
            )
            df.write.mode("append").parquet(landing.folder(entity))
        stream.start(landing).awaitTermination()

    return land_and_process


@pytest.fixture
def replay(deliver, tmp_path: Path):
    def process_with_replay(stream, first_batch, second_batch):
        deliver(stream, *first_batch)
        # Delete the commit file so Spark treats the micro-batch as incomplete and replays it.
        (commit_file,) = tmp_path.glob("lake/checkpoints/*/commits/0")
        commit_file.unlink()
        commit_file.with_name(".0.crc").unlink(missing_ok=True)
        deliver(stream, *second_batch)
        deliver(stream)
        return stream.read()

    return process_with_replay


def test_bronze_ingests_each_row_exactly_once(spark, lake, replay):
    first_batch = [run(1), run(1), run(2, None, None, None, None)]
    second_batch = [run(1), run(3, recorded=timestamp_at(-400))]
    bronze_df = replay(BronzeStream(lake, RUNS), first_batch, second_batch)
    assert_same_rows(
        bronze_df.dropna(subset="ingestion_ts").drop("ingestion_ts"),
        to_dataframe(spark, *first_batch, *second_batch),
    )


def test_inspections_are_deduplicated_and_routed_to_silver_or_quarantine(
    lake, layers, replay
):
    stream = InspectionStream(lake, layers, state_partitions=2)
    first_batch = [
        inspection(1, kind=None),
        inspection(1, kind=None),
        inspection(2, count=None),
    ]
    second_batch = [
        inspection(1, kind=None, recorded=timestamp_at(900)),
        inspection(2, count=3),
        inspection(3, run_id=9),
    ]
    replay(stream, first_batch, second_batch)
    assert_same_rows(
        stream.silver.read().select("inspection_id", "defect_count"), [(1, 2), (2, 3)]
    )
    assert_same_rows(
        stream.quarantine.read()
        .dropna(subset="quarantined_at")
        .select("inspection_id", "dq_reason"),
        [
            (2, "DefectCount is NULL"),
            (3, "ProductionRunID not found in silver_productionruns"),
        ],
    )


def test_daily_totals_include_all_clean_runs_regardless_of_lateness(
    lake, layers, replay
):
    first_batch = [
        run(1, actual=30, scrap=3),
        run(2, actual=0, on=None),
        run(3, scrap=-1),
    ]
    totals_df = replay(
        ProductionTotalsStream(lake, layers),
        first_batch,
        [run(4, actual=10, scrap=7, recorded=timestamp_at(-400))],
    )
    assert_same_rows(totals_df, [(day(2), 1, 1, 40, 10, 0.25), (None, 1, 1, 0, 5, 0.0)])


def test_stream_picks_up_orders_published_by_another_process(spark, lake, deliver):
    silver = lake.table(WORK_ORDERS.silver_table)
    silver.overwrite(to_dataframe(spark, order(1)))
    stream = ProductionTotalsStream(lake, StoredLayers(lake))
    deliver(stream, run(1, 1))
    folder = silver.write_unpublished(to_dataframe(spark, order(2, plant_id=2)), [])
    silver.versions.publish(Version(folder, WORK_ORDERS.source_schema, []))
    deliver(stream, run(2, 2))
    assert values(stream.read(), "plant_id") == [1, 2]


@pytest.mark.parametrize(
    ("kind", "arrival", "ancestors"),
    [
        (ProductionTotalsStream, run(order_id=7), 1),
        (InspectionStream, inspection(run_id=7), 2),
    ],
)
def test_small_batch_joins_only_referenced_parent_rows(
    spark, lake, deliver, monkeypatch, kind, arrival, ancestors
):
    ids_df = spark.range(2_000_000).selectExpr(
        "id AS work_order_id", "id AS production_run_id"
    )
    large_dfs = {
        entity: ids_df.withColumns(
            {name: F.lit(row[name]) for name in row if name not in ids_df.columns}
        ).select(*row)
        for entity, row in (order(), run())
    }
    parent_row_counts = []

    def narrow_parent_spy(*args):
        filtered_df = narrow_parent(*args)
        parent_row_counts.append(filtered_df.count())
        return filtered_df

    monkeypatch.setattr("plantflow.layers.narrow_parent", narrow_parent_spy)
    stream = kind(lake, Layers(FrameSource(large_dfs)))
    deliver(stream, arrival)
    assert parent_row_counts == [1] * ancestors and stream.read().count() == 1


def test_parent_lookups_push_down_id_filters_and_avoid_shuffle_under_skew(
    spark, tmp_path, monkeypatch
):
    ids_df = spark.range(200_000).selectExpr(
        "id * (id % 2) AS work_order_id", "id AS production_run_id"
    )
    for entity, row in (order(), run()):
        source_df = ids_df.withColumns(
            {name: F.lit(row[name]) for name in row if name not in ids_df.columns}
        ).select(*row)
        entity.with_source_types(source_df).write.parquet(
            str(tmp_path / f"{entity.name}.parquet")
        )
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("plantflow.layers.materialize", materialize_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        batch = BatchLayers(
            open_layers(spark, tmp_path),
            INSPECTIONS,
            to_dataframe(spark, inspection(run_id=7)),
        )
        assert values(batch.flagged(INSPECTIONS), "dq_status") == ["clean"]
    runs_plan, orders_plan = plans
    assert (
        "LessThanOrEqual(production_run_id,7)" in runs_plan
        and "hashpartitioning" not in runs_plan
    )
    assert (
        "LessThanOrEqual(work_order_id,7)" in orders_plan
        and "hashpartitioning" not in orders_plan
    )


def test_stream_raises_when_checkpoint_is_lost(lake, layers, deliver, tmp_path):
    stream = ProductionTotalsStream(lake, layers)
    deliver(stream, run(1))
    (tmp_path / "lake" / "checkpoints").rename(tmp_path / "mislaid")
    with pytest.raises(CheckpointLost):
        deliver(stream, run(2))


def test_out_of_order_reading_does_not_overwrite_latest(lake, layers, replay):
    second_batch = [
        reading(2, taken=timestamp_at(5, 7), recorded=timestamp_at(9)),
        reading(3, quantity=-1, taken=timestamp_at(6)),
        reading(4, taken=None),
    ]
    latest_df = replay(
        LatestStockStream(lake, layers),
        [reading(1, quantity=0, taken=timestamp_at(5, 8))],
        second_batch,
    )
    assert_same_rows(latest_df, [(1, 1, 1, 0, timestamp_at(5, 8), False)])


def test_stale_update_does_not_restore_deleted_order(lake, replay):
    first_batch = [
        change(1, 1, deleted=True, made=timestamp_at(5)),
        change(2, 2, made=timestamp_at(5)),
    ]
    second_batch = [
        change(3, 1, made=timestamp_at(4)),
        change(4, 2, made=timestamp_at(5), end=None),
    ]
    current_df = replay(OrderChangeStream(OrderBook(lake)), first_batch, second_batch)
    assert_same_rows(
        current_df.select("work_order_id", "change_id", "dq_reason"),
        [(2, 4, "Unknown")],
    )


def test_alert_requires_both_bad_run_count_and_rate_thresholds(lake, layers, replay):
    first_batch = [run(order_id=None, recorded=timestamp_at(1, 10.5))] * 4 + [
        run(recorded=timestamp_at(1, 9))
    ] * 34
    second_batch = [run(scrap=-1, recorded=timestamp_at(1, 10))] * 2 + [
        run(scrap=-1, recorded=timestamp_at(1, 11))
    ]
    windows_df = replay(
        QualityAlertStream(lake, layers, period_hours=2), first_batch, second_batch
    )
    assert_same_rows(
        windows_df.drop("bad_rate"),
        [
            (timestamp_at(1, 8), 34, 0, False),
            (timestamp_at(1, 9), 40, 6, False),
            (timestamp_at(1, 10), 7, 7, True),
            (timestamp_at(1, 11), 1, 1, False),
        ],
    )


def test_runs_and_inspections_match_regardless_of_arrival_order(spark, lake, replay):
    stream = InspectionMatchStream(lake)
    first_batch = [
        run(1, recorded=timestamp_at(1)),
        run(1, recorded=timestamp_at(1)),
        run(3, recorded=timestamp_at(1)),
        inspection(20, 2, recorded=timestamp_at(4)),
    ]
    second_batch = [
        inspection(10, 1, recorded=timestamp_at(3)),
        run(2, recorded=timestamp_at(4)),
        run(4, recorded=timestamp_at(9)),
    ]
    outside_window = [
        inspection(30, 3, recorded=timestamp_at(3, 0.001)),
        inspection(31, 3, recorded=timestamp_at(1, -0.001)),
    ]
    matches_df = replay(stream, first_batch, second_batch + outside_window)
    assert_same_rows(
        matches_df.select("production_run_id", "inspection_id"),
        [(1, 10), (1, 10), (2, 20), (3, None), (4, None)],
    )
    assert values(stream.overdue(now=timestamp_at(10)), "production_run_id") == [3]
    assert values(stream.waiting.read(), "production_run_id") == [3, 4]
    assert_same_rows(spark.table(f"{lake.name}.run_inspection_matches"), matches_df)

"""Test streaming jobs across micro-batches: late data, retractions, and crash recovery."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stagewise import schemas
from stagewise.analytics.changes import get_latest_changes
from stagewise.models.risk import BreachRisk
from stagewise.models.store import load_model
from stagewise.plans import live
from stagewise.plans.common_sql import UPDATED_LOG, logged
from stagewise.plans.live_sql import DELIVERY_LATENESS
from stagewise.plans.updates_sql import MERGED_ORDERS
from stagewise.sources import files
from stagewise.sources.tables import create_literal_df, read_table
from stagewise.streaming.landing import LateRowRouter, LogLandingSink
from stagewise.streaming.monitors import HourlyThroughput, SlaAlerts, SlidingBreachRate
from stagewise.streaming.orders import (
    StreamingOrderFact,
    StreamingStageIntervals,
    OrderStatus,
    union_orders_and_logs,
)
from stagewise.streaming.replay import replay_as_stream, replay_update_batches
from stagewise.streaming.scoring import OrderScores
from tests.support import cases
from tests.support.cases import make_log_rows
from tests.support.compare import assert_same_rows, fetch_sql_rows


class StreamInbox:
    """A Parquet streaming source that tests append rows to between runs."""

    def __init__(self, warehouse, name, schema):
        self.spark = warehouse.spark
        self.path = warehouse.path(name)
        self.schema = schema
        Path(self.path).mkdir(parents=True)
        self.stream = self.spark.readStream.schema(schema).parquet(self.path)

    def deliver(self, *rows):
        create_literal_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.path, mode="append"
        )
        return self.stream


@pytest.fixture
def feed(warehouse):
    return StreamInbox(warehouse, "inbox", schemas.LOGS_SCHEMA)


@pytest.fixture
def orders(spark):
    return create_literal_df(
        spark,
        [cases.order(1, "Critical"), cases.order(3, "Expedited", "B")],
        schemas.ORDERS_SCHEMA,
    )


def hours(offset):
    return cases.placed_at(1) + timedelta(hours=offset)


def catch_up_after_crash(job, stream):
    """Fail after publishing a micro-batch but before its checkpoint commit, then restart so Spark reprocesses it."""
    original_publish = job.publish

    def publish_then_fail(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    job.publish = publish_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(stream)
    job.publish = original_publish
    job.compact_every = 1
    return job.catch_up(stream)


def test_landing_deduplicates_events_and_quarantines_incomplete_rows(warehouse, feed):
    job = LogLandingSink(warehouse)
    job.catch_up(feed.deliver(*make_log_rows(1, "Received@0 Received@0")))
    duplicate_row = ("ORD-00001", "Received", hours(0), "resent", "other notes")
    incomplete_row = ("ORD-00001", None, hours(1), None, None)
    landed_df = catch_up_after_crash(
        job, feed.deliver(duplicate_row, incomplete_row, *make_log_rows(1, "Packed@20"))
    )

    assert_same_rows(landed_df.select("stage"), [("Received",), ("Packed",)])
    partition_dirs = {path.name for path in Path(job.path).glob("event_date=*")}
    assert partition_dirs == {"event_date=2024-01-01", "event_date=2024-01-02"}
    assert job.quarantine.read().select("reason").collect() == [("missing_stage",)]


def test_landing_ignores_temporary_files_from_interrupted_write(spark, warehouse, feed):
    job, (row,) = LogLandingSink(warehouse), make_log_rows(1, "Received@0")
    committed_task_path = (
        f"{job.path}/_temporary/0/task_202401010000_0001_m_000000/event_date=2024-01-01"
    )
    create_literal_df(spark, [row[:3]], schemas.LOG_ENTRIES_SCHEMA).write.parquet(
        committed_task_path
    )
    assert job.catch_up(feed.deliver(row)).count() == 1


def test_replay_resumes_from_checkpoint_on_rerun(spark, warehouse, awkward_dir):
    first_run_rows = live.stream_hourly_throughput(
        spark, awkward_dir, warehouse.root
    ).collect()
    snapshot = cases.snapshot_dir(warehouse.path(HourlyThroughput.name))
    assert len({path.parent for path in snapshot}) >= 3
    assert_same_rows(
        live.stream_hourly_throughput(spark, awkward_dir, warehouse.root),
        first_run_rows,
    )
    assert cases.snapshot_dir(warehouse.path(HourlyThroughput.name)) == snapshot


def test_late_row_does_not_regress_order_status(warehouse, feed):
    job = OrderStatus(warehouse)
    assert (
        job.catch_up(feed.deliver(*make_log_rows(1, "Packed@9")), state_partitions=2)
        .first()
        .log_rows
        == 1
    )
    assert (
        len(
            list(Path(warehouse.path("order_status_checkpoint")).glob("state/0/[0-9]*"))
        )
        == 2
    )
    assert warehouse.spark.conf.get("spark.sql.shuffle.partitions") == "4"
    status_df = catch_up_after_crash(
        job, feed.deliver(*make_log_rows(1, "Backordered@4 Picking@9"))
    )
    assert status_df.collect() == [("ORD-00001", "Packed", hours(9), hours(4), 3, 1, 0)]


def test_late_row_splits_existing_interval(warehouse, feed):
    job = StreamingStageIntervals(warehouse)
    columns = ["from_stage", "to_stage", "hours_in_stage"]
    initial_df = job.catch_up(
        feed.deliver(*make_log_rows(1, "Received@0 Confirmed@1 Packed@9"))
    )
    assert_same_rows(
        initial_df.select(*columns),
        [("Received", "Confirmed", 1.0), ("Confirmed", "Packed", 8.0)],
    )

    updated_df = catch_up_after_crash(
        job, feed.deliver(*make_log_rows(1, "Picking@4 Packed@9"))
    )
    expected = [
        ("Received", "Confirmed", 1.0),
        ("Confirmed", "Picking", 3.0),
        ("Picking", "Packed", 5.0),
    ]
    assert_same_rows(updated_df.select(*columns), expected)


def test_fact_row_is_emitted_after_order_arrives_and_deleted_on_cancellation(
    warehouse, feed
):
    job = StreamingOrderFact(warehouse)
    order_inbox = StreamInbox(warehouse, "order_inbox", schemas.ORDERS_SCHEMA)
    combined_stream = union_orders_and_logs(
        order_inbox.stream, feed.deliver(*make_log_rows(1, "Shipped@25"))
    )
    assert job.catch_up(combined_stream).collect() == []

    order_inbox.deliver(cases.order(1, "Critical"))
    assert catch_up_after_crash(job, combined_stream).select(
        "time_to_ship_hours", "sla_stage"
    ).collect() == [(25.0, "Breached")]

    feed.deliver(*make_log_rows(1, "Cancelled@2"))
    assert job.catch_up(combined_stream).collect() == []


def test_throughput_is_not_double_counted_after_crash(warehouse, feed, orders):
    job = HourlyThroughput(warehouse, orders)
    job.catch_up(feed.deliver(*make_log_rows(1, "Packed@2.5")))
    counts_df = catch_up_after_crash(
        job, feed.deliver(*make_log_rows(1, "Packed@2"), *make_log_rows(77, "Packed@2"))
    )
    expected = [
        ("Team A", 2, hours(2), hours(2.5)),
        ("Unassigned", 1, hours(2), hours(2)),
    ]
    assert_same_rows(counts_df.drop("hour_start", "stage"), expected)


def test_alerts_fire_on_event_time_and_are_resolved_or_retracted(
    warehouse, feed, orders
):
    job = SlaAlerts(warehouse, orders)
    assert (
        job.catch_up(feed.deliver((None, None, hours(24), None, None))).collect() == []
    )

    open_alerts_df = catch_up_after_crash(
        job, feed.deliver((None, None, hours(49), None, None))
    )
    assert_same_rows(
        open_alerts_df.select("order_id", "outcome"),
        [("ORD-00001", "Open"), ("ORD-00003", "Open")],
    )

    updated_alerts_df = job.catch_up(
        feed.deliver(
            *make_log_rows(1, "Shipped@24"),
            *make_log_rows(3, "Cancelled@48.5 Shipped@48.5"),
        )
    )
    assert updated_alerts_df.select("order_id", "resolved_at", "outcome").collect() == [
        ("ORD-00003", hours(48.5), "Shipped")
    ]


def test_earlier_shipment_reassigns_order_to_earlier_sliding_windows(
    warehouse, feed, orders
):
    job = SlidingBreachRate(warehouse, orders)
    assert (
        job.catch_up(feed.deliver(*make_log_rows(1, "Shipped@28")))
        .select("breach_rate")
        .collect()
        == [(100.0,)] * 4
    )
    updated_df = catch_up_after_crash(
        job, feed.deliver(*make_log_rows(1, "Shipped@16 Shipped@90"))
    )
    assert_same_rows(
        updated_df,
        [(hours(16 - offset), "Team A", 1, 0, 0.0) for offset in (0, 6, 12, 18)],
    )


def test_lateness_cutoff_advances_per_delivery_not_per_micro_batch(warehouse):
    job = LateRowRouter(warehouse)
    feed = StreamInbox(warehouse, "inbox", schemas.LOG_UPDATES_SCHEMA)

    def make_message(message_id, delivery_id, event_time):
        return (
            message_id,
            delivery_id,
            datetime(2024, 2, 1),
            "ORD-00001",
            "Packed",
            event_time,
            None,
            None,
        )

    job.catch_up(feed.deliver(make_message(1, 1, hours(50))))
    next_messages = [
        make_message(2, 1, hours(0)),
        make_message(3, 2, hours(26)),
        make_message(4, 2, hours(25)),
        make_message(5, 2, None),
    ]
    report_df = catch_up_after_crash(job, feed.deliver(*next_messages))

    assert_same_rows(
        report_df.drop("max_delay_hours"),
        [(1, None, 2, 0, 0, 0), (2, hours(26), 1, 1, 1, 1)],
    )
    assert_same_rows(
        job.backfill.read().select("message_id", "timing"),
        [(4, "late"), (5, "untimed")],
    )

    with pytest.raises(
        StreamingQueryException, match="delivery 1 arrived after a later delivery"
    ):
        job.catch_up(feed.deliver(make_message(6, 1, hours(99))))


def test_delivery_order_is_preserved_when_file_mtimes_are_equal(
    spark, warehouse, awkward_dir
):
    updates_df = read_table(spark, awkward_dir, "log_updates")
    inbox_path = warehouse.path("inbox")
    replay_update_batches(updates_df, inbox_path)
    for file in Path(inbox_path).glob("*/*.parquet"):
        os.utime(file, (1_700_000_000, 1_700_000_000))
    report_df = LateRowRouter(warehouse).catch_up(
        replay_update_batches(updates_df, inbox_path)
    )
    assert_same_rows(report_df, fetch_sql_rows(awkward_dir, DELIVERY_LATENESS))


def test_replay_ingests_new_rows_and_rejects_source_deletions(spark, warehouse, orders):
    def replay_and_count_entries(rows):
        stream = replay_as_stream(
            create_literal_df(spark, rows, schemas.LOGS_SCHEMA), warehouse.path("inbox")
        )
        return (
            HourlyThroughput(warehouse, orders)
            .catch_up(stream)
            .select("stage", "entries")
        )

    assert replay_and_count_entries([]).collect() == []
    assert replay_and_count_entries(make_log_rows(1, "Packed@1")).collect() == [
        ("Packed", 1)
    ]
    assert_same_rows(
        replay_and_count_entries(make_log_rows(1, "Packed@1 Packed@1 Shipped@2")),
        [("Packed", 2), ("Shipped", 1)],
    )
    with pytest.raises(ValueError, match="have left the table"):
        replay_and_count_entries(make_log_rows(1, "Packed@1 Shipped@2 Shipped@3"))


def test_interrupted_copy_is_not_replayed(spark, warehouse, orders, monkeypatch):
    logs_df = create_literal_df(
        spark, make_log_rows(1, "Packed@1"), schemas.LOGS_SCHEMA
    )
    inbox_path = warehouse.path("inbox")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move", lambda *_: 1 / 0)
        replay_as_stream(logs_df, inbox_path)
    counts_df = HourlyThroughput(warehouse, orders).catch_up(
        replay_as_stream(logs_df, inbox_path)
    )
    assert counts_df.select("stage", "entries").collect() == [("Packed", 1)]


def test_micro_batches_are_sized_by_bytes(spark, warehouse):
    logs_df = create_literal_df(spark, cases.LOGS, schemas.LOGS_SCHEMA).coalesce(1)
    batch_row_counts = []
    writer = replay_as_stream(
        logs_df, warehouse.path("inbox"), batch_bytes=1
    ).writeStream.trigger(availableNow=True)
    counting_writer = writer.foreachBatch(
        lambda batch_df, _: batch_row_counts.append(batch_df.count())
    )
    counting_writer.start(
        checkpointLocation=warehouse.path("checkpoint")
    ).awaitTermination()
    assert len(batch_row_counts) >= 8 and sum(batch_row_counts) == len(cases.LOGS)


def test_streamed_orders_are_scored_with_saved_models(spark, warehouse, data_dir):
    scores_df = live.stream_order_scoring(spark, data_dir, warehouse.root)
    breached_expr = "if(was_cancelled = 0 AND to_ship IS NOT NULL, is_late::INT, NULL)"
    expected_sql = f"""WITH changed AS (FROM ({MERGED_ORDERS}) WHERE last_change_id IS NOT NULL)
        SELECT order_id, c.last_change_id, {breached_expr}
        FROM changed c LEFT JOIN {logged("changed", UPDATED_LOG)} USING (order_id)"""
    assert_same_rows(
        scores_df.select("order_id", "change_id", "breached"),
        fetch_sql_rows(data_dir, expected_sql),
    )
    rows = scores_df.collect()
    assert all(
        0 < row.cancel_probability < 1
        and 0 <= row.predicted_hours <= row.promised_hours
        for row in rows
    )
    current_orders_df = get_latest_changes(
        read_table(spark, data_dir, "order_updates")
    ).filter("op <> 'delete'")
    batch_scores_df = (
        load_model(warehouse, BreachRisk)
        .score(current_orders_df)
        .select("order_id", "probability")
    )
    assert_same_rows(
        scores_df.select("order_id", "breach_probability"), batch_scores_df
    )

    stale_delete = (
        10**9,
        9,
        datetime(1990, 1, 1),
        "delete",
        rows[0].order_id,
        *[None] * 8,
    )
    newer_delete = (
        10**9 + 1,
        9,
        datetime(2090, 1, 1),
        "delete",
        rows[1].order_id,
        *[None] * 8,
    )
    deletes_df = create_literal_df(
        spark, [stale_delete, newer_delete], schemas.ORDER_UPDATES_SCHEMA
    )
    stream = replay_as_stream(
        read_table(spark, data_dir, "order_updates").union(deletes_df),
        warehouse.path("order_updates_inbox"),
    )
    remaining_df = catch_up_after_crash(OrderScores(warehouse), stream).select(
        "order_id"
    )
    assert_same_rows(
        remaining_df, [(row.order_id,) for row in rows if row is not rows[1]]
    )

"""Incrementally updated tables: crash recovery, idempotent replays, compaction and monthly backfills."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import BooleanType

from stagewise import schemas
from stagewise.analytics.changes import apply_changes
from stagewise.jobs import backfill, incremental
from stagewise.jobs.archive import LogArchive
from stagewise.jobs.history import maintain_history
from stagewise.jobs.releases import FactReleases
from stagewise.operators import ordering
from stagewise.operators.fact import order_fact
from stagewise.schemas import LONG, TEXT, build_schema
from stagewise.sources import files
from stagewise.sources.batches import DELETED, BatchTable, KeyedTable
from stagewise.sources.tables import create_literal_df, read_table
from tests.support import cases
from tests.support.compare import assert_same_rows, get_physical_plan

ORDER_UPDATES = [
    (1, 1, datetime(2024, 2, 5), "delete", *cases.order(1)),
    (2, 2, datetime(2024, 2, 4), "upsert", *cases.order(1)),
    (3, 2, datetime(2024, 2, 4), "upsert", *cases.order(99, "Critical")),
]
LOG_UPDATES = [
    (message_id, batch, datetime(2024, 2, 6), *cases.make_log_rows(order_no, event)[0])
    for message_id, (batch, order_no, event) in enumerate(
        [
            (1, 99, "Shipped@30"),
            (1, 2, "Received@0"),
            (2, 4, "Cancelled@70"),
            (2, 99, "Shipped@30"),
        ]
    )
]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the Spark application."""


@pytest.fixture
def updates(spark):
    order_updates = create_literal_df(
        spark, ORDER_UPDATES, schemas.ORDER_UPDATES_SCHEMA
    )
    return order_updates, create_literal_df(
        spark, LOG_UPDATES, schemas.LOG_UPDATES_SCHEMA
    )


def run_with_write_failures(monkeypatch, job, failing_writes):
    """Retry ``job`` to completion, crashing on ``failing_writes`` (1-based) and leaving their uncommitted files behind."""
    write_counter = count(1)
    original_write_marked = files.write_marked

    def flaky_write(df, path):
        if next(write_counter) in failing_writes:
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(path, mode="append")
            raise SimulatedCrash
        original_write_marked(df, path)

    monkeypatch.setattr(files, "write_marked", flaky_write)
    for _ in failing_writes:
        with pytest.raises(SimulatedCrash):
            job()
    return job()


def test_order_merge_resumes_and_stale_upsert_does_not_undo_delete(
    spark, warehouse, updates, monkeypatch
):
    orders, _ = cases.tables(spark)
    merged_df = run_with_write_failures(
        monkeypatch,
        lambda: incremental.merge_order_updates(warehouse, orders, updates[0]),
        {1, 4},
    )
    assert_same_rows(
        merged_df,
        [
            *((*row, None) for row in cases.ORDERS[1:]),
            (*cases.order(99, "Critical"), 3),
        ],
    )


def test_log_append_resumes_and_replay_writes_nothing(
    spark, warehouse, updates, monkeypatch
):
    _, logs = cases.tables(spark)
    stored_df = run_with_write_failures(
        monkeypatch,
        lambda: incremental.append_log_updates(warehouse, logs, updates[1]),
        {2},
    )
    appended_rows = [
        (*cases.make_log_rows(99, "Shipped@30")[0], 1),
        (*cases.make_log_rows(4, "Cancelled@70")[0], 2),
    ]
    assert_same_rows(stored_df, [*((*row, 0) for row in cases.LOGS), *appended_rows])

    files_before = cases.snapshot_dir(warehouse.root)
    incremental.append_log_updates(warehouse, logs, updates[1])
    assert cases.snapshot_dir(warehouse.root) == files_before


def test_maintain_fact_resumes_and_writes_only_affected_orders(
    spark, warehouse, updates, monkeypatch
):
    orders, logs = cases.tables(spark)
    fact_df = run_with_write_failures(
        monkeypatch,
        lambda: incremental.maintain_fact(warehouse, orders, logs, *updates),
        {2, 4},
    )

    all_logs = logs.union(updates[1].select(*logs.columns))
    assert_same_rows(fact_df, order_fact(apply_changes(orders, updates[0]), all_logs))
    committed_dirs = files.get_latest_committed_attempts(
        spark, incremental.fact_table(warehouse).path
    )
    second_batch = spark.read.parquet(committed_dirs["batch_2"]).select(
        "order_id", DELETED
    )
    assert_same_rows(
        second_batch, [("ORD-00001", True), ("ORD-00004", True), ("ORD-00099", False)]
    )


def test_maintain_fact_rejects_out_of_order_batch(spark, warehouse, updates):
    incremental.maintain_fact(
        warehouse, *cases.tables(spark), *(df.filter("batch_no = 2") for df in updates)
    )
    with pytest.raises(ValueError, match="Batch 1 arrived after a later one"):
        incremental.maintain_fact(warehouse, *cases.tables(spark), *updates)


def test_batch_rewrite_keeps_old_files_and_is_visible_only_after_commit(
    spark, warehouse
):
    table = BatchTable(spark, warehouse.path("numbers"), build_schema(id=LONG))
    first_attempt_df = table.write(1, spark.range(2))
    files_before = set(Path(table.path).rglob("*"))
    with pytest.raises(Exception, match="cut short"):
        table.write(
            1, spark.range(1).selectExpr("bigint(raise_error('cut short')) AS id")
        )
    assert_same_rows(table.read(), [(0,), (1,)])

    table.write(1, spark.range(7, 8))
    assert_same_rows(table.read(), [(7,)])
    assert_same_rows(first_attempt_df, [(0,), (1,)])
    assert table.batches() == [1] and files_before < set(Path(table.path).rglob("*"))


def test_interrupted_compaction_is_retried(spark, warehouse, monkeypatch):
    table = BatchTable(spark, warehouse.path("numbers"), build_schema(id=LONG))
    for batch in (1, 2):
        table.write(batch, spark.range(batch, batch + 1))
    run_with_write_failures(monkeypatch, table.compact, {1})
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot_2.1"
    }
    assert_same_rows(table.read(), [(1,), (2,)])


def test_attempts_sort_numerically_even_after_earlier_attempts_expire(spark, tmp_path):
    for dir_name in ("batch_1.9", "batch_1.10", "batch_10"):
        files.create_text(spark, f"{tmp_path}/{dir_name}/{files.SUCCESS_MARKER}", "")
    assert (
        files.create_attempt_dir(spark, f"{tmp_path}/batch_1")
        == f"{tmp_path}/batch_1.11"
    )
    committed_dirs = files.get_latest_committed_attempts(spark, str(tmp_path))
    assert committed_dirs == {
        "batch_1": f"{tmp_path}/batch_1.10",
        "batch_10": f"{tmp_path}/batch_10",
    }


def test_compaction_preserves_rows_tombstones_and_history(spark, warehouse):
    schema = build_schema(key=TEXT, version=LONG)
    table = KeyedTable(
        spark, warehouse.path("versions"), schema, ["key"], precedence=[desc("version")]
    )

    def write_batch(batch, *rows):
        table.write(
            batch,
            create_literal_df(
                spark, rows, build_schema(schema, **{DELETED: BooleanType()})
            ),
        )

    write_batch(-1, ("a", 1, False), ("b", 1, False))
    write_batch(0, ("a", 5, True), ("b", 2, False))
    table.compact()
    write_batch(3, ("a", 4, False), ("c", 1, False))

    assert_same_rows(table.read(), [("b", 2), ("c", 1)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot_0",
        "batch_3",
    }
    assert_same_rows(table.read(before=0), [("a", 1), ("b", 1)])
    assert table.pending([4, 3, 0, -1]) == [4]


def test_small_update_ranks_and_shuffles_only_changed_keys(spark, warehouse):
    table = KeyedTable(
        spark,
        warehouse.path("versions"),
        build_schema(key=LONG, version=LONG),
        ["key"],
        [desc("version")],
    )
    table.seed(spark.range(50_000).selectExpr("id AS key", "5L AS version"))
    table.write(1, spark.range(2).selectExpr("id AS key", "4 + 2 * id AS version"))
    table.compact_if_due()
    current_df = table.read()
    assert_same_rows(current_df.filter("key < 3"), [(0, 5), (1, 6), (2, 5)])

    union_plan = current_df._jdf.queryExecution().executedPlan().inputPlan()
    unchanged_plan, changed_plan = (
        union_plan.children().apply(branch).toString() for branch in (0, 1)
    )
    assert (
        "LeftAnti" in unchanged_plan
        and "Window" not in unchanged_plan
        and "hashpartitioning" not in unchanged_plan
    )
    assert "LeftSemi" in changed_plan and "Window" in changed_plan


def test_jobs_compact_and_track_processed_batches_after_old_dirs_expire(
    spark, warehouse, updates
):
    orders, logs = cases.tables(spark)
    merged_df = incremental.merge_order_updates(warehouse, orders, updates[0])
    for result in (
        merged_df,
        incremental.maintain_fact(warehouse, orders, logs, *updates),
    ):
        assert {path.split("/")[-2] for path in result.inputFiles()} == {"snapshot_2"}
    table = incremental.order_table(warehouse)
    for dir_name in ("seed", "batch_1", "batch_2"):
        Path(table.path, dir_name, files.SUCCESS_MARKER).unlink()
    assert table.is_seeded() and table.pending([1, 2, 3]) == [3]
    with pytest.raises(ValueError, match="Batch 0 arrived after a later one"):
        table.pending([0, 1, 2])


def test_every_release_stays_readable_and_can_be_restored(
    spark, warehouse, updates, monkeypatch
):
    (orders, logs), releases = cases.tables(spark), FactReleases(warehouse)
    releases.publish(orders, logs, *(df.filter("batch_no = 1") for df in updates))
    releases.restore(0)
    assert releases.current() == 0
    assert_same_rows(releases.read(), order_fact(orders, logs))

    run_with_write_failures(
        monkeypatch, lambda: releases.publish(orders, logs, *updates), {1}
    )
    assert (releases.batches(), releases.current()) == ([None, 1, 2], 2)
    for release_no in range(3):
        order_updates, log_updates = (
            df.filter(f"batch_no <= {release_no}") for df in updates
        )
        rebuilt_df = order_fact(
            apply_changes(orders, order_updates),
            logs.union(log_updates.select(*logs.columns)),
        )
        assert_same_rows(releases.read(release_no), rebuilt_df)
    with pytest.raises(LookupError):
        releases.restore(3)


def make_daily_updates(spark, days):
    """Build synthetic order and log updates, with one batch per day that upserts and ships one order."""
    timestamp = datetime(2024, 2, 1)
    order_updates = [
        (day, day, timestamp, "upsert", *cases.order(day, "Critical")) for day in days
    ]
    log_updates = [
        (day, day, timestamp, *cases.make_log_rows(day, "Shipped@5")[0]) for day in days
    ]
    return create_literal_df(
        spark, order_updates, schemas.ORDER_UPDATES_SCHEMA
    ), create_literal_df(spark, log_updates, schemas.LOG_UPDATES_SCHEMA)


def test_log_sort_count_does_not_grow_with_releases_per_publish(
    spark, warehouse, monkeypatch
):
    sort_calls = []
    original_find_cuts = ordering.find_cuts
    monkeypatch.setattr(
        ordering,
        "find_cuts",
        lambda *args: sort_calls.append(args) or original_find_cuts(*args),
    )
    releases = FactReleases(warehouse)
    releases.publish(*cases.tables(spark), *make_daily_updates(spark, range(1, 5)))

    # One sort for release 0, one for the affected orders, and one for the intervals split by new rows.
    assert (releases.current(), len(sort_calls)) == (4, 3)


def test_each_fact_batch_reads_only_its_own_changes(spark, warehouse, monkeypatch):
    write_calls, original_write = [], KeyedTable.write
    monkeypatch.setattr(
        KeyedTable,
        "write",
        lambda *args: write_calls.append(args[1:]) or original_write(*args),
    )
    incremental.maintain_fact(
        warehouse, *cases.tables(spark), *make_daily_updates(spark, range(1, 4))
    )

    assert [batch for batch, _ in write_calls] == [1, 2, 3]
    for batch, batch_df in write_calls:
        plan = get_physical_plan(batch_df)
        assert (
            plan.count("Location:") == 1
            and "PartitionFilters" in plan
            and "Exchange" not in plan
        )
        assert_same_rows(
            batch_df.select("order_id", "time_to_ship_hours"),
            [(cases.order_id(batch), 5.0)],
        )


def test_maintain_fact_resumes_correctly_with_duplicate_ids_and_tied_updates(
    spark, warehouse
):
    orders, logs = cases.tables(
        spark,
        [cases.order(1), cases.order(1), cases.order(2), cases.order(2, order_id=None)],
    )
    timestamp = datetime(2024, 2, 1)
    order_updates = [
        *[
            (
                7,
                batch,
                timestamp,
                "upsert",
                *cases.order(2, "Expedited", buyer_name=None),
            )
            for batch in (1, 1, 3)
        ],
        (6, 2, timestamp, "delete", *cases.order(2)),
        (8, 3, timestamp, "delete", *cases.order(77)),
    ]
    updates = (
        create_literal_df(spark, order_updates, schemas.ORDER_UPDATES_SCHEMA),
        make_daily_updates(spark, [1, 2])[1],
    )
    incremental.maintain_fact(
        warehouse, orders, logs, *(df.filter("batch_no = 1") for df in updates)
    )
    fact_df = incremental.maintain_fact(warehouse, orders, logs, *updates)

    expected = [
        ("ORD-00001", "Standard", False, 5.0),
        ("ORD-00002", "Expedited", True, 5.0),
    ]
    assert_same_rows(
        fact_df.selectExpr(
            "order_id", "priority", "buyer_name IS NULL", "time_to_ship_hours"
        ),
        expected,
    )


def test_frequently_updated_order_is_replicated_once_per_batch(
    spark, warehouse, monkeypatch
):
    captured_dfs = []
    original_per_batch = incremental.per_batch
    monkeypatch.setattr(
        incremental,
        "per_batch",
        lambda rows, since: captured_dfs.append(rows)
        or original_per_batch(rows, since),
    )
    order_updates = [
        (n, n % 2, datetime(2024, 2, 1), "upsert", *cases.order(1, total_units=n))
        for n in range(51)
    ]
    updates = (
        create_literal_df(spark, order_updates, schemas.ORDER_UPDATES_SCHEMA),
        make_daily_updates(spark, [])[1],
    )
    fact_df = incremental.maintain_fact(warehouse, *cases.tables(spark), *updates)

    assert [df.count() for df in captured_dfs] == [3]
    assert_same_rows(
        fact_df.filter("order_id = 'ORD-00001'").select("total_units"), [(50,)]
    )


def test_releases_match_full_rebuild_with_null_duplicate_and_early_rows(
    spark, warehouse, no_broadcasts
):
    timestamp = datetime(2024, 2, 1)
    null_timestamp_row = (cases.order_id(9), "Backordered", None, None, None)
    order_updates = [
        *[(1, -1, timestamp, "upsert", *cases.order(2, None, order_date=None))] * 2,
        (2, 0, timestamp, "delete", *cases.order(1)),
        (3, 0, timestamp, "delete", *cases.order(77)),
        (4, 5, timestamp, "upsert", *cases.order(1, "Critical")),
        (5, 5, timestamp, "upsert", *cases.order(50)),
    ]
    batched_log_rows = [
        *(
            (-1, row)
            for row in cases.make_log_rows(50, "Received@0 Picking@3")
            + cases.make_log_rows(1, "Packed@14 Packed@14")
        ),
        *(
            (0, row)
            for row in (
                null_timestamp_row,
                (cases.order_id(7), None, cases.placed_at(7), None, None),
            )
        ),
        (3, (None, "Shipped", timestamp, None, None)),
        *(
            (5, row)
            for row in cases.make_log_rows(50, "Confirmed@1")
            + cases.make_log_rows(10, "Received@0")
            + cases.make_log_rows(7, "Packed@50")
        ),
    ]
    log_updates = [
        (message_id, batch, timestamp, *row)
        for message_id, (batch, row) in enumerate(batched_log_rows)
    ]
    updates = create_literal_df(
        spark, order_updates, schemas.ORDER_UPDATES_SCHEMA
    ), create_literal_df(spark, log_updates, schemas.LOG_UPDATES_SCHEMA)
    (orders, logs), releases = cases.tables(spark), FactReleases(warehouse)
    releases.publish(orders, logs, *updates)

    assert releases.batches() == [None, -1, 0, 3, 5]
    for release_no, batch in enumerate([-1, 0, 3, 5], 1):
        order_updates_df, log_updates_df = (
            df.filter(f"batch_no <= {batch}") for df in updates
        )
        rebuilt_df = order_fact(
            apply_changes(orders, order_updates_df),
            logs.union(log_updates_df.select(*logs.columns)),
        )
        assert_same_rows(releases.read(release_no), rebuilt_df)


def test_batch_without_order_ids_publishes_unchanged_release(spark, warehouse):
    log_updates = create_literal_df(
        spark,
        [(1, 1, datetime(2024, 2, 1), None, None, None, None, None)],
        schemas.LOG_UPDATES_SCHEMA,
    )
    releases = FactReleases(warehouse)
    releases.publish(
        *cases.tables(spark),
        create_literal_df(spark, [], schemas.ORDER_UPDATES_SCHEMA),
        log_updates,
    )
    assert_same_rows(releases.read(1), releases.read(0))


def test_late_arriving_changes_split_and_retract_versions(
    spark, warehouse, monkeypatch
):
    changes = [
        (1, 1, 5, "Critical"),
        (2, 1, 9, "Critical"),
        (3, 2, 7, "Expedited"),
        (4, 3, 7, "Critical"),
    ]
    rows = [
        (n, batch, datetime(2024, 2, day), "upsert", *cases.order(1, priority))
        for n, batch, day, priority in changes
    ]
    orders = cases.tables(spark, [cases.order(1)])[0]
    order_updates = create_literal_df(spark, rows, schemas.ORDER_UPDATES_SCHEMA)

    def update_and_collect_versions(last_batch):
        history = maintain_history(
            warehouse, orders, order_updates.filter(f"batch_no <= {last_batch}")
        )
        return sorted(
            history.selectExpr(
                "version_no", "priority", "day(valid_from)", "day(valid_to)"
            ).collect()
        )

    split_versions = [
        (1, "Standard", None, 5),
        (2, "Critical", 5, 7),
        (3, "Expedited", 7, 9),
        (4, "Critical", 9, None),
    ]
    assert (
        run_with_write_failures(
            monkeypatch, lambda: update_and_collect_versions(2), {3}
        )
        == split_versions
    )
    assert update_and_collect_versions(3) == [
        (1, "Standard", None, 5),
        (2, "Critical", 5, None),
    ]


def test_archive_moves_whole_orders_and_leaves_other_months_unchanged(
    spark, warehouse, monkeypatch
):
    def make_logs(*entries):
        rows = [
            (order_id, stage, month and datetime(2024, month, 1), None, None)
            for order_id, stage, month in entries
        ]
        return create_literal_df(spark, rows, schemas.LOGS_SCHEMA)

    def count_by_order_and_month():
        return archive.read().groupBy("order_id", "archive_month").count()

    archive = LogArchive(warehouse)
    cutoff = datetime(2024, 6, 1)
    archive.add(
        "first",
        make_logs(
            ("a", "Delivered", 1),
            ("a", None, None),
            ("b", "Cancelled", 2),
            ("c", "Packed", 3),
        ),
    )
    archive.run(cutoff)
    january_files = cases.snapshot_dir(warehouse.path("stored_log_2024_01"))
    for _ in range(2):
        archive.add(
            "late",
            make_logs(
                ("b", "Packed", 6), ("c", "Delivered", 4), (None, "Delivered", 1)
            ),
        )
    counts_before_crash = count_by_order_and_month().collect()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_text", lambda *_: 1 / 0)
        archive.run(cutoff)
    assert_same_rows(count_by_order_and_month(), counts_before_crash)

    archive.run(cutoff)
    assert_same_rows(
        count_by_order_and_month(),
        [("a", "2024-01", 2), ("b", None, 2), ("c", "2024-04", 2), (None, None, 1)],
    )
    files_before_rerun = cases.snapshot_dir(warehouse.root)
    archive.run(cutoff)
    assert cases.snapshot_dir(warehouse.root) == files_before_rerun
    assert (
        january_files
        and cases.snapshot_dir(warehouse.path("stored_log_2024_01")) == january_files
    )


def test_late_arriving_row_does_not_shuffle_affected_months(
    spark, sample_dir, warehouse, shuffled_bytes
):
    archive = LogArchive(warehouse)
    cutoff = datetime(2024, 6, 1)
    logs = read_table(spark, sample_dir, "raw_logs").withColumn(
        "notes", expr("sha2(order_id || timestamp, 512)")
    )
    archive.add(
        "first",
        logs.union(
            cases.tables(spark, logs=cases.make_log_rows(10**8, "Delivered@1"))[1]
        ),
    )
    archive.run(cutoff)
    archive.add(
        "late", cases.tables(spark, logs=cases.make_log_rows(10**8, "Packed@1000"))[1]
    )
    archive.run(cutoff)

    assert shuffled_bytes() < 20 * logs.count()
    moved_df = archive.read().filter(col("order_id") == cases.order_id(10**8))
    assert moved_df.select("archive_month").collect() == [("2024-02",)] * 2
    assert archive.read().count() == logs.count() + 2


def test_backfill_empties_a_month_and_leaves_other_months_unchanged(spark, warehouse):
    year_end = datetime(2024, 12, 31, 23, 59)
    order_rows = [
        cases.order(1),
        cases.order(2, order_date=year_end),
        cases.order(3, order_date=None),
    ]
    log_rows = [
        row
        for order_no in (1, 2, 3)
        for row in cases.make_log_rows(order_no, "Received@0")
    ]
    backfill.write_by_month(
        warehouse, order_fact(*cases.tables(spark, order_rows, log_rows))
    )
    january_path = warehouse.path(f"{backfill.MONTHLY_FACT_TABLE}_2024_01")
    files_before = cases.snapshot_dir(january_path)

    late_rows = [
        *cases.make_log_rows(1, "Cancelled@1"),
        *cases.make_log_rows(2, "Cancelled@1"),
        *cases.make_log_rows(3, "Backordered@1"),
    ]
    backfill.rebuild_months(
        warehouse,
        *cases.tables(spark, order_rows, log_rows + late_rows),
        ["2024-12", "unknown"],
    )

    assert files_before and cases.snapshot_dir(january_path) == files_before
    stored_df = backfill.read_by_month(warehouse).select(
        "order_month", "was_backordered"
    )
    assert_same_rows(stored_df, [("2024-01", 0), ("unknown", 1)])


def test_backfill_rejects_invalid_month_format(spark, warehouse):
    with pytest.raises(ValueError, match="yyyy-MM"):
        backfill.rebuild_months(warehouse, *cases.tables(spark), ["2024-01/.."])

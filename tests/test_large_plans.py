"""Fact queries return the same rows under large-table plans, with skew sampling forced and broadcasts disabled."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from stagewise.analytics.routes import transitions
from stagewise.operators import skew
from stagewise.operators.fact import order_fact
from stagewise.operators.lifecycle import build_steps
from stagewise.operators.ordering import sort_with_position
from stagewise.plans import (
    facts,
    facts_sql,
    reports,
    reports_sql,
    stages,
    stages_sql,
    updates,
    updates_sql,
)
from stagewise.plans.routes_sql import STAGE_TRANSITIONS
from stagewise.sources.scratch import stash
from stagewise.sources.tables import read_orders_and_logs
from tests.support import cases
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch, no_broadcasts):
    monkeypatch.setattr(skew, "_SMALL_INPUT_BYTES", 0)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (facts.order_fact, facts_sql.ORDER_FACT),
        (facts.order_fact_extended, facts_sql.ORDER_FACT_EXTENDED),
        (facts.materialize_sql_file, facts_sql.FACT_WITH_CANCELLED),
        (stages.stage_intervals, stages_sql.STAGE_INTERVALS),
        (reports.report_order_table, reports_sql.ORDER_RECORDS),
        (updates.fact_incremental_upsert, updates_sql.UPDATED_FACT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_find_cuts_does_not_count_log_rows(spark, sample_dir, monkeypatch):
    _, logs = read_orders_and_logs(spark, sample_dir)
    monkeypatch.setattr(
        type(logs), "count", lambda _: pytest.fail("The rows were counted.")
    )
    assert skew.find_cuts(logs, ["order_id"], ["timestamp"]).points


@pytest.mark.parametrize(
    "orders",
    ["true", "order_id <> 'ORD-00001'"],
    ids=["standing_order", "no_hot_order"],
)
def test_rows_sorted_per_task_are_bounded(spark, sample_dir, monkeypatch, orders):
    logs = read_orders_and_logs(spark, sample_dir)[1].filter(orders)
    rows_per_task = logs.count() // (4 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task, raising=False)
    steps_df = build_steps(logs).select("to_stage", spark_partition_id().alias("task"))

    assert (
        max(
            row_count
            for _, row_count in steps_df.groupBy("task")
            .agg(count("to_stage"))
            .collect()
        )
        < 4 * rows_per_task
    )
    assert get_physical_plan(steps_df).count("hashpartitioning") == 1


def test_transitions_match_reference_sql_with_many_small_tasks(
    spark, awkward_dir, monkeypatch
):
    _, logs = read_orders_and_logs(spark, awkward_dir)
    monkeypatch.setattr(
        skew,
        "ROWS_PER_TASK",
        logs.count() // (4 * spark.sparkContext.defaultParallelism) + 1,
    )
    assert_matches_sql(transitions(logs), awkward_dir, STAGE_TRANSITIONS)


def test_oversized_sample_is_downsampled_uniformly(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SAMPLE_ROWS", 200)
    df = stash(
        spark.range(90_000).selectExpr("if(id % 3 = 0, 'zz', string(id % 5000)) AS key")
    )
    assert set(skew.find_cuts(df, ["key"]).points) == {'{"key":"zz"}'}


def test_sort_with_position_numbers_rows_without_range_partitioning(spark):
    numbered_df = sort_with_position(
        stash(spark.range(30_000).selectExpr("id * 7919 % 30000 AS key", "id")), ["key"]
    )
    rows = numbered_df.select("key", "position", spark_partition_id()).collect()
    assert [row[:2] for row in rows] == [
        (key, key + 1) for key in range(30_000)
    ] and rows[-1][2] >= 3
    assert "rangepartitioning" not in get_physical_plan(numbered_df)


def test_sql_file_slices_sub_hour_and_sub_second_bursts(spark, tmp_path):
    offset_micros_sql = (
        "pmod(xxhash64(id), array(10000000000000, 3000000000, 900000, 1)[int(id % 4)])"
    )
    logs = spark.range(200_000).selectExpr(
        "if(id < 199000, 'ORD-00001', format_string('ORD-%05d', id % 12)) AS order_id",
        "array('Received', 'Picking', 'Shipped', 'Backordered', 'stray', NULL)[pmod(hash(id), 6)] AS stage",
        f"if(id % 99 = 0, NULL, timestamp_ntz'2024-01-02' + INTERVAL 1 MICROSECOND * {offset_micros_sql}) AS timestamp",
    )
    logs.write.parquet(str(tmp_path / "raw_logs.parquet"))
    cases.tables(spark)[0].write.parquet(str(tmp_path / "raw_orders.parquet"))
    expected = order_fact(
        *read_orders_and_logs(spark, str(tmp_path)), include_cancelled=True
    )
    assert_same_rows(facts.materialize_sql_file(spark, str(tmp_path)), expected)

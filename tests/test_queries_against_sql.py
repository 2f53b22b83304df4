"""Test that every query expressible in SQL matches its reference SQL on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stagewise.plans import (
    audits,
    audits_sql,
    buyers,
    buyers_sql,
    dashboards,
    dashboards_sql,
    facts,
    facts_sql,
    live,
    live_sql,
    reports,
    reports_sql,
    routes,
    routes_sql,
    schedules,
    schedules_sql,
    service_levels,
    service_levels_sql,
    stages,
    stages_sql,
    updates,
    updates_sql,
)
from tests.support.compare import assert_matches_sql, get_physical_plan

EXPECTED = {
    facts.order_fact: facts_sql.ORDER_FACT,
    facts.order_fact_extended: facts_sql.ORDER_FACT_EXTENDED,
    facts.materialize_sql_file: facts_sql.FACT_WITH_CANCELLED,
    facts.validate_fact: facts_sql.FACT_CHECKS,
    facts.export_fact_csv: facts_sql.FACT_AFTER_CSV,
    facts.ingest_orders_csv: facts_sql.PARSED_ORDERS,
    facts.ingest_logs_csv: facts_sql.PARSED_LOGS,
    facts.refresh_with_quarantine: facts_sql.FACT_AFTER_QUARANTINE,
    facts.standardize_raw_tables: facts_sql.STANDARDIZED_ORDERS,
    reports.report_order_table: reports_sql.ORDER_RECORDS,
    reports.report_kpis: reports_sql.REPORT_KPIS,
    reports.report_team_ship_time: reports_sql.TEAM_SHIP_TIME,
    reports.report_daily_volume: reports_sql.DAILY_VOLUME,
    reports.report_sla_by_priority: reports_sql.SLA_BY_PRIORITY,
    reports.report_category_counts: reports_sql.CATEGORY_COUNTS,
    reports.on_time_rate_by_tier: reports_sql.ON_TIME_RATE_BY_TIER,
    reports.cancellation_rate: reports_sql.CANCELLATION_RATE,
    reports.kpi_cube: reports_sql.KPI_CUBE,
    reports.rolling_on_time_rate: reports_sql.ROLLING_ON_TIME_RATE,
    reports.on_time_rate_shift: reports_sql.ON_TIME_RATE_SHIFT,
    reports.lead_time_percentiles: reports_sql.LEAD_TIME_PERCENTILES,
    dashboards.dashboard_kpis: dashboards_sql.VIEW_KPIS,
    dashboards.dashboard_detail_export: dashboards_sql.VIEW_DETAIL,
    dashboards.dashboard_team_ship_time: dashboards_sql.VIEW_TEAM_SHIP_TIME,
    dashboards.dashboard_daily_volume: dashboards_sql.VIEW_DAILY_VOLUME,
    dashboards.dashboard_sla_counts: dashboards_sql.VIEW_SLA_COUNTS,
    dashboards.dashboard_category_share: dashboards_sql.VIEW_CATEGORY_SHARE,
    dashboards.dashboard_filter_options: dashboards_sql.FILTER_OPTIONS,
    updates.merge_order_updates: updates_sql.MERGED_ORDERS,
    updates.append_log_updates: updates_sql.DISTINCT_LOG,
    updates.fact_incremental_upsert: updates_sql.UPDATED_FACT,
    updates.fact_releases: updates_sql.RELEASE_KPIS,
    updates.order_version_history: updates_sql.ORDER_VERSIONS,
    updates.log_archive: updates_sql.ARCHIVED_LOG,
    updates.fact_month_backfill: updates_sql.BACKFILLED_FACT,
    updates.fact_refresh_diff: updates_sql.FACT_DIFF,
    updates.team_at_event_time: updates_sql.TEAM_AT_EVENT_TIME,
    audits.raw_quality_audit: audits_sql.QUALITY_AUDIT,
    audits.order_number_gaps: audits_sql.ORDER_NUMBER_GAPS,
    audits.double_submitted_orders: audits_sql.DOUBLE_SUBMISSIONS,
    audits.audit_sample: audits_sql.AUDIT_SAMPLE,
    stages.event_sequence: stages_sql.EVENT_SEQUENCE,
    stages.stage_intervals: stages_sql.STAGE_INTERVALS,
    stages.stage_ranking: stages_sql.STAGE_RANKING,
    stages.order_timeline: stages_sql.ORDER_TIMELINE,
    stages.event_log_bottlenecks: stages_sql.USER_BOTTLENECKS,
    stages.team_stage_bottlenecks: stages_sql.TEAM_STAGE_BOTTLENECKS,
    stages.dwell_outliers: stages_sql.DWELL_OUTLIERS,
    stages.slowdown_change_points: stages_sql.CHANGE_POINTS,
    schedules.planned_stage_durations: schedules_sql.PLANNED_DURATIONS,
    schedules.projected_schedule: schedules_sql.PROJECTED_LOG,
    schedules.plan_vs_actual: schedules_sql.PLAN_VS_ACTUAL,
    routes.stage_transitions: routes_sql.STAGE_TRANSITIONS,
    routes.route_variants: routes_sql.ROUTE_VARIANTS,
    routes.route_conformance: routes_sql.ROUTE_CONFORMANCE,
    routes.stage_funnel: routes_sql.STAGE_FUNNEL,
    routes.cancellation_loss: routes_sql.CANCELLATION_LOSS,
    routes.hold_attribution: routes_sql.HOLD_ATTRIBUTION,
    routes.stage_backlog_daily: routes_sql.DAILY_BACKLOG,
    routes.team_load_at_order: routes_sql.TEAM_LOAD_AT_ORDER,
    service_levels.sla_rule_comparison: service_levels_sql.RULE_COMPARISON,
    service_levels.overdue_open_orders: service_levels_sql.OVERDUE_OPEN_ORDERS,
    service_levels.slowest_orders_per_team: service_levels_sql.WORST_BREACHES,
    service_levels.breach_bottlenecks: service_levels_sql.BREACH_BOTTLENECKS,
    service_levels.sla_limit_sweep: service_levels_sql.LIMIT_SWEEP,
    service_levels.ship_time_survival: service_levels_sql.SHIP_TIME_SURVIVAL,
    service_levels.backorder_impact: service_levels_sql.BACKORDER_IMPACT,
    service_levels.breach_patterns: service_levels_sql.BREACH_PATTERNS,
    service_levels.bottleneck_relief: service_levels_sql.BOTTLENECK_RELIEF,
    service_levels.missing_stage_estimates: service_levels_sql.MISSING_STAGES,
    buyers.buyer_scorecard: buyers_sql.BUYER_SCORECARD,
    buyers.buyer_breach_streaks: buyers_sql.BREACH_STREAKS,
    buyers.buyer_name_clusters: buyers_sql.NAME_CLUSTERS,
    live.stream_log_landing: live_sql.LANDED_LOG,
    live.stream_order_status: live_sql.ORDER_STATUS,
    live.stream_order_fact: live_sql.LIVE_FACT,
    live.stream_hourly_throughput: live_sql.HOURLY_THROUGHPUT,
    live.stream_sla_alerts: live_sql.SLA_ALERTS,
    live.stream_sliding_breach_rate: live_sql.SLIDING_BREACH_RATE,
    live.stream_stage_intervals: live_sql.LIVE_INTERVALS,
    live.stream_late_rows: live_sql.DELIVERY_LATENESS,
}


def check(spark, data_dir, query):
    result = query(spark, data_dir)
    plan = get_physical_plan(result)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )
    assert_matches_sql(result, data_dir, EXPECTED[query])


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir):
    """Yield futures for the selected checks, run concurrently because one small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (p["tables"], p["query"]): pool.submit(
            check, spark, data_dirs[p["tables"]], p["query"]
        )
        for p in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, tables, query):
    outcomes[tables, query].result()

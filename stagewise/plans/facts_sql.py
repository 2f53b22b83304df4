"""Expected results of the ``facts`` queries, in DuckDB SQL."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from stagewise.domain import CATEGORIES, KNOWN_STAGES, PRIORITIES, REGIONS, TEAMS
from stagewise.plans.common_sql import (
    ACTIVE_ORDERS,
    EXTENDED_SLA_STATUS,
    UPDATED_LOG,
    fact,
    bottlenecks_sql,
)

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    "VARCHAR": "(?s).*",
    "TIMESTAMP": f"([1-9][0-9]{{3}}|0[1-9][0-9][0-9]|00[1-9][0-9]|000[1-9])-[0-9][0-9]-[0-9][0-9] {_TIME_PATTERN}",
    "DOUBLE": r"-?[0-9]{1,18}(\.[0-9]+)?",
    "BIGINT": "-?[0-9]{1,18}",
}


def _parse_csv_sql(table: str, header: str, **column_types: str) -> str:
    columns = header.split(",")
    record_pattern = ",".join([_CSV_FIELD_PATTERN] * len(columns))
    text_exprs, cast_exprs = [], []
    for name in columns:
        sql_type = column_types.get(name, "VARCHAR")
        unquoted = (
            f"""if(f.{name}[1] = '"', replace(f.{name}[2:-2], '""', '"'), f.{name})"""
        )
        text_exprs.append(f"nullif({unquoted}, '') AS {name}_text")
        cast_exprs.append(
            f"try_cast(if(regexp_full_match({name}_text, '{_TYPE_PATTERNS[sql_type]}'), {name}_text, NULL) AS {sql_type}) AS {name}"
        )
    cast_failed = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)" for name in column_types
    )
    return f"""
        WITH split AS (
            SELECT *, regexp_full_match(record_text, '{record_pattern}') AS whole,
                regexp_extract(record_text, '^{record_pattern}$', {columns}) AS f
            FROM {table} WHERE record_text NOT IN ('', '{header}')),
        unquoted AS (SELECT *, {", ".join(text_exprs)} FROM split),
        typed AS (SELECT *, {", ".join(cast_exprs)} FROM unquoted)
        SELECT record_id, file_name, if(whole, if({cast_failed}, 'bad_value', 'ok'), 'malformed') AS status, {header}
        FROM typed"""


ORDER_FACT = f"FROM {fact()}"

FACT_WITH_CANCELLED = f"FROM {fact(keep='true')}"

ORDER_FACT_EXTENDED = f"""
    SELECT order_id, buyer_name, region, fulfillment_team, priority, product_category, order_date, order_value_usd,
        total_units, confirmed_at, shipped_at, delivered_at, to_confirm / 100 AS time_to_confirm_hours,
        to_ship / 100 AS time_to_ship_hours, to_deliver / 100 AS time_to_deliver_hours,
        {EXTENDED_SLA_STATUS} AS sla_stage, ({EXTENDED_SLA_STATUS} = 'Breached')::INT AS sla_breached, was_backordered,
        bottleneck_stage, bottleneck_hours
    FROM {ACTIVE_ORDERS} LEFT JOIN {bottlenecks_sql(ended_by="length")} USING (order_id)"""

FACT_CHECKS = f"""
    WITH facts AS (
        SELECT 'current' AS candidate, * FROM {fact()} UNION ALL SELECT 'updated', * FROM {fact(log=UPDATED_LOG)}),
    counts AS (
        SELECT candidate, (count(order_id) = 0)::BIGINT AS not_empty,
            count(*) FILTER (time_to_ship_hours < 0) AS non_negative_ship_time,
            count(DISTINCT sla_stage) FILTER (sla_stage NOT IN ('On-Time', 'Breached')) AS accepted_sla_values
        FROM (VALUES ('current'), ('updated')) AS c(candidate) LEFT JOIN facts USING (candidate) GROUP BY ALL)
    SELECT candidate, check_name, violations = 0 AS passed, violations,
        CASE WHEN passed THEN NULL WHEN check_name = 'not_empty' THEN 'the table has no rows'
            ELSE 'time_to_ship_hours is negative in ' || violations || ' row(s)' END AS detail
    FROM counts UNPIVOT (violations FOR check_name IN (not_empty, non_negative_ship_time, accepted_sla_values))"""

FACT_AFTER_CSV = f"""
    SELECT * REPLACE (
        nullif(order_id, '') AS order_id, nullif(buyer_name, '') AS buyer_name, nullif(region, '') AS region,
        nullif(fulfillment_team, '') AS fulfillment_team, nullif(priority, '') AS priority,
        nullif(product_category, '') AS product_category, nullif(bottleneck_stage, '') AS bottleneck_stage)
    FROM {fact()}"""

PARSED_ORDERS = _parse_csv_sql(
    "order_csv",
    "order_id,buyer_name,region,fulfillment_team,priority,product_category,order_date,order_value_usd,total_units",
    order_date="TIMESTAMP",
    order_value_usd="DOUBLE",
    total_units="BIGINT",
)

PARSED_LOGS = _parse_csv_sql(
    "log_csv", "order_id,stage,timestamp,event,notes", timestamp="TIMESTAMP"
)

_LATEST_ORDERS = f"""(FROM ({PARSED_ORDERS}) WHERE status = 'ok'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY order_id))"""

FACT_AFTER_QUARANTINE = f"""
    FROM {fact(_LATEST_ORDERS, f"(FROM ({PARSED_LOGS}) WHERE status = 'ok')")}
    WHERE coalesce(time_to_ship_hours, 0) >= 0"""


def _standardize_sql(table: str, **canonical_values: Sequence[str]) -> str:
    """Build SQL that standardizes spellings, counting nonstandard (``stray``) and ``fixed`` values per row."""
    normalize_template = (
        "translate(replace(trim({}, ' '), '&amp;', '&'), '"
        + f"{ascii_uppercase}', '{ascii_lowercase}')"
    )
    matches = {
        name: f"{list(values)}[list_position({[value.lower() for value in values]}, {normalize_template.format(f't.{name}')})]"
        for name, values in canonical_values.items()
    }
    corrected_columns = ", ".join(
        f"coalesce({match}, t.{name}) AS {name}" for name, match in matches.items()
    )
    nonstandard_count = " + ".join(
        f"if(t.{name} NOT IN {tuple(values)}, 1, 0)"
        for name, values in canonical_values.items()
    )
    corrected_count = " + ".join(
        f"if(t.{name} <> {match}, 1, 0)" for name, match in matches.items()
    )
    return f"(SELECT * REPLACE ({corrected_columns}), {nonstandard_count} AS stray, {corrected_count} AS fixed FROM {table} t)"


_CLEAN_ORDERS = _standardize_sql(
    "raw_orders",
    region=REGIONS,
    priority=PRIORITIES,
    fulfillment_team=TEAMS,
    product_category=CATEGORIES,
)
STANDARDIZED_ORDERS = f"""
    WITH clean_orders AS {_CLEAN_ORDERS}, clean_logs AS {_standardize_sql("raw_logs", stage=KNOWN_STAGES)},
    counts AS (
        SELECT order_id, sum(fixed)::BIGINT AS corrected_values, sum(stray - fixed)::BIGINT AS unknown_values
        FROM (FROM clean_orders UNION ALL BY NAME FROM clean_logs) GROUP BY order_id)
    SELECT order_id, o.region, o.priority, o.fulfillment_team, o.product_category, corrected_values, unknown_values,
        a.sla_stage AS old_sla_stage, b.sla_stage AS new_sla_stage
    FROM clean_orders o JOIN counts USING (order_id)
    LEFT JOIN {fact()} a USING (order_id) LEFT JOIN {fact("clean_orders", "clean_logs")} b USING (order_id)"""

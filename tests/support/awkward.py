"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted CSV records. Keys are skewed: one order
accounts for a third of the log rows and one buyer for a third of the orders. Timestamps include ties,
fractional seconds and values in a daylight-saving gap; amounts include NaN and infinity; nullable
columns contain nulls.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stagewise import schemas
from stagewise.domain import CATEGORIES, KNOWN_STAGES, PRIORITIES, REGIONS, ROUTE, TEAMS
from stagewise.sources.tables import INPUT_SCHEMAS

START = datetime(2024, 2, 20)
HOT_ORDER = "ORD-00001"
ORDER_COUNT = 2_400

BUYERS = (
    *(f"Buyer {number}" for number in range(0, 400, 7)),
    *(
        'Acme, "North" Ltd',
        "ACME North Ltd.",
        "Acme Nort Ltd",
        " padded ",
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
    ),
    *(
        "NA",
        "",
        "商店",
        "店",
        "\U0001f4e6",
        "～",
        "Café",
        "Café",
        "x" * 200,
        "x" * 199,
        "x" * 63 + "y" + "x" * 136,
    ),
)
UNKNOWN_STAGES = ("Returned", "shipped", "Shipped ", "Étape", "\U0001f4e6", "～", "")
HOLD_NOTES = (
    "Waited 41.5 hrs: shelf empty",
    "Waited 7 hrs: two\nlines",
    "Waited 3. hrs: x",
    "Waited 2 hrs: ",
)
NOTES = (None, None, "", *HOLD_NOTES)
GAP_SECONDS = (0, 1, 18, 522, 3_600, 7_200, 7_218, 21_600, 86_400, 17.999999, 18.000001)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    orders = _orders(rng)
    logs = [
        row
        for order in orders[1:]
        if rng.random() > 0.03
        for row in _random_order_log(rng, order[0], order[6])
    ]
    logs += [_random_log_row(rng, HOT_ORDER) for _ in range(len(logs) // 2)]
    logs += [_random_log_row(rng, _random_order_id(rng)) for _ in range(200)]
    logs += rng.sample(logs, 600)
    rng.shuffle(logs)
    late_logs = [
        _random_log_row(
            rng, rng.choice([HOT_ORDER, _random_order_id(rng), _random_order_id(rng)])
        )
        for _ in range(2_400)
    ]
    late_logs += rng.sample(logs, 100) + rng.sample(late_logs, 100)
    order_updates = [_random_order_update(rng, change_id) for change_id in range(500)]
    exported_ids = {order[0] for order in orders[1:200]}
    return {
        "raw_orders": orders,
        "raw_logs": logs,
        "order_updates": order_updates + rng.sample(order_updates, 30),
        "log_updates": [
            (n, rng.choice([1, 2, 5]), _random_timestamp(rng), *row)
            for n, row in enumerate(late_logs)
        ],
        "order_csv": _make_csv_records(
            rng,
            schemas.ORDERS_SCHEMA.names,
            orders[:200] + [_random_order(rng, o[0]) for o in orders[:40]],
        ),
        "log_csv": _make_csv_records(
            rng,
            schemas.LOGS_SCHEMA.names,
            [row for row in logs if row[0] in exported_ids or not row[0]],
        ),
        "order_plans": [
            _random_order_plan(rng, f"ORD-{number:05d}") for number in range(1, 600)
        ],
        "saved_views": _make_saved_views(),
        "events": [_random_event(rng) for _ in range(3_000)],
    }


def _maybe_null(rng, value, null_probability=0.03):
    return None if rng.random() < null_probability else value


def _random_timestamp(rng):
    if rng.random() < 0.03:
        return datetime(2024, 3, 10, 2, 30)
    offset = timedelta(
        days=rng.randrange(110), hours=rng.choice([0, 6, 23, rng.randrange(24)])
    )
    return (
        START
        + offset
        + timedelta(seconds=rng.choice([0, 0, 0.25, rng.randrange(3_600)]))
    )


def _random_order_id(rng):
    return _maybe_null(rng, f"ORD-{rng.randrange(2, ORDER_COUNT * 5 // 4):05d}")


def _random_order(rng, order_id):
    edge_case_amount = rng.choice(
        [0.0, -12.5, 0.125, 1.005, 3e12, float("nan"), float("inf")]
    )
    values = (
        rng.choice(["Big Buyer, Inc.", rng.choice(BUYERS), rng.choice(BUYERS)]),
        rng.choice([*REGIONS, *REGIONS, "west", "*"]),
        rng.choice([*TEAMS, *["Team C"] * 3, "Équipe E"]),
        rng.choice([*PRIORITIES, *PRIORITIES, "Rush"]),
        rng.choice([*CATEGORIES, "Toys, Games"]),
        _random_timestamp(rng),
        edge_case_amount if rng.random() < 0.05 else rng.randrange(100_000) / 100,
        rng.randrange(-3, 300),
    )
    return (order_id, *(_maybe_null(rng, value) for value in values))


def _orders(rng):
    numbers = sorted(rng.sample(range(2, ORDER_COUNT * 6 // 5), ORDER_COUNT))
    ids = [
        HOT_ORDER,
        *(f"ORD-{number:05d}" for number in numbers),
        "ORD-0000007",
        "ORD-1234567",
        "ord-9",
        "ORD-9\n",
    ]
    orders = []
    for order_id in ids:
        order = _random_order(rng, order_id)
        if orders and orders[-1][6] and rng.random() < 0.15:
            resubmitted_at = orders[-1][6] + timedelta(
                seconds=rng.choice([0, 59.5, 600, 600.000001])
            )
            order = (order_id, *orders[-1][1:6], resubmitted_at, *orders[-1][7:])
        orders.append(order)
    return orders


def _random_order_log(rng, order_id, order_date):
    stages = list(ROUTE[: rng.choice([1, 3, 6, 7, 7, 7, 7])])
    extra_stage_probabilities = {
        "Backordered": 0.2,
        "Cancelled": 0.08,
        "Picking": 0.1,
        rng.choice(UNKNOWN_STAGES): 0.1,
    }
    for extra_stage, probability in extra_stage_probabilities.items():
        if rng.random() < probability:
            stages.insert(rng.randint(1, len(stages)), extra_stage)
    event_time = (order_date or _random_timestamp(rng)) - timedelta(
        days=rng.choice([3, *[0] * 40])
    )
    for stage in stages:
        yield order_id, _maybe_null(rng, stage), _maybe_null(
            rng, event_time
        ), "stage_entered", rng.choice(NOTES)
        event_time += timedelta(
            seconds=rng.choice(
                [*GAP_SECONDS, *[round(rng.lognormvariate(10, 1), 3)] * 8]
            )
        )


def _random_log_row(rng, order_id):
    stages = [
        stage
        for stage in (*KNOWN_STAGES, *UNKNOWN_STAGES[:3])
        if order_id != HOT_ORDER or stage != "Cancelled"
    ]
    return (
        order_id,
        _maybe_null(rng, rng.choice(stages)),
        _maybe_null(rng, _random_timestamp(rng)),
        None,
        rng.choice(NOTES),
    )


def _random_order_update(rng, change_id):
    order = _random_order(
        rng, rng.choice([HOT_ORDER, f"ORD-{rng.randrange(2, 400):05d}"])
    )
    op = rng.choice(
        ["upsert", "upsert", "Delete", "delete" if order[0] != HOT_ORDER else "upsert"]
    )
    return (
        change_id,
        rng.choice([1, 3, 5]),
        START + timedelta(days=rng.randrange(0, 110, 5)),
        op,
        *order,
    )


def _random_order_plan(rng, order_id):
    boundary_values = [0, 10, 2**31 - 1]
    stage_seconds = [
        _maybe_null(
            rng, rng.choice(boundary_values + [rng.randrange(-500, 99_999)] * 9), 0.01
        )
        for _ in range(7)
    ]
    hold_seconds = rng.choice([None, 0, -5, 180, 179, 150_300])
    hold_index, cancel_index = (rng.choice([None, *range(7)]) for _ in range(2))
    return (
        order_id,
        _maybe_null(rng, stage_seconds[: rng.choice([5, 7, *[6] * 12])]),
        hold_index,
        hold_seconds,
        cancel_index,
    )


def _random_event(rng):
    event_type = rng.choice(["view", "click", "signup", "purchase", "error"])
    user_id = rng.choice([1, rng.randrange(900), rng.randrange(900)])
    return (
        rng.randrange(50),
        _maybe_null(rng, _random_timestamp(rng)),
        _maybe_null(rng, user_id),
        _maybe_null(rng, event_type),
    )


def _make_saved_views():
    return [
        (1, "everything", None, None, None, None, None),
        (
            2,
            "repeats and nulls",
            ["West", "West", None, "*"],
            None,
            ["Team C", None],
            date(2024, 3, 10),
            None,
        ),
        (
            3,
            "one day",
            None,
            ["Critical", "Rush"],
            None,
            date(2024, 3, 10),
            date(2024, 3, 10),
        ),
        (4, "nothing ticked", [], None, None, None, None),
        (5, "dates swapped", None, None, None, date(2024, 4, 1), date(2024, 3, 1)),
        (
            -6,
            None,
            list(REGIONS),
            list(PRIORITIES),
            list(TEAMS),
            None,
            date(2024, 2, 29),
        ),
    ]


def _make_csv_records(rng, header, rows):
    corruptions = (
        lambda text: text + ",",
        lambda text: text + "\n",
        lambda text: '"' + text,
        lambda text: text.replace(",", ";"),
        lambda text: text.replace(",", ',a"b', 1),
        lambda text: text.replace(",,", ',"",'),
        lambda text: text.replace("-03-", "-3-")
        .replace("-04-", "-13-")
        .replace("2024-05", "0000-05"),
        lambda text: text.replace("02-2", "02-3")
        .replace(" 00:", " 24:")
        .replace(".", "e"),
        lambda text: rng.choice([None, "", " ", ",".join(header)]),
    )
    records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            v.replace(microsecond=0) if isinstance(v, datetime) else v for v in row
        )
        text = buffer.getvalue().removesuffix("\r\n")
        records.append(rng.choice(corruptions)(text) if rng.random() < 0.2 else text)
    return [
        (number, f"depot{number % 2}.csv", text)
        for number, text in enumerate([",".join(header), *records])
    ]

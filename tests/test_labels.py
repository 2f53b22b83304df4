"""Known labels are encoded as integers for shuffles, and all values round-trip unchanged."""

import random
from itertools import product

import pytest

from stagewise.analytics.report import build_order_records
from stagewise.domain import CATEGORIES, PRIORITIES, REGIONS, ROUTE, TEAMS
from stagewise.functions.labels import pack_labels, unpack_labels
from stagewise.operators.fact import order_fact
from stagewise.schemas import TEXT, build_schema
from stagewise.sources.scratch import stash
from stagewise.sources.tables import create_literal_df
from tests.support import cases
from tests.support.compare import assert_same_rows


def test_known_unknown_and_null_labels_round_trip(spark):
    known_labels = {
        "stage": ROUTE,
        "state of ticket": ("on 'hold' \\", "fermé"),
        "free": (),
    }
    rows = list(
        product(
            *(
                [*labels, "shipped", "Packed ", "", None]
                for labels in known_labels.values()
            )
        )
    )
    df = create_literal_df(
        spark, rows, build_schema(**dict.fromkeys(known_labels, TEXT))
    )
    unpacked_df = unpack_labels(stash(pack_labels(df, known_labels)), known_labels)
    assert unpacked_df.dtypes == df.dtypes
    assert_same_rows(unpacked_df, rows)


def test_pack_labels_rejects_encoding_wider_than_64_bits(spark):
    with pytest.raises(ValueError, match="64 bits"):
        pack_labels(spark.range(1), {f"stage_{i}": ROUTE for i in range(16)})


def shipped_orders(spark, transform_label):
    rng = random.Random(12)
    order_numbers = range(10_000)
    known_labels = {
        "region": REGIONS,
        "fulfillment_team": TEAMS,
        "priority": PRIORITIES,
        "product_category": CATEGORIES,
    }
    order_labels = [
        {
            column: transform_label(rng.choice(labels))
            for column, labels in known_labels.items()
        }
        for _ in order_numbers
    ]
    orders = [
        cases.order(order_no, **order_labels[order_no]) for order_no in order_numbers
    ]
    return cases.tables(
        spark,
        orders,
        [
            row
            for order_no in order_numbers
            for row in cases.make_log_rows(order_no, "Shipped@30")
        ],
    )


def test_known_labels_shuffle_fewer_bytes_than_unknown_labels_in_fact_and_order_records(
    spark, no_broadcasts, shuffled_bytes
):
    def measure_shuffle_bytes(transform_label):
        bytes_before = shuffled_bytes()
        fact_df = stash(order_fact(*shipped_orders(spark, transform_label)))
        bytes_after_fact = shuffled_bytes()
        stash(build_order_records(fact_df))
        return bytes_after_fact - bytes_before, shuffled_bytes() - bytes_after_fact

    ratios = [
        known_bytes / unknown_bytes
        for known_bytes, unknown_bytes in zip(
            measure_shuffle_bytes(str), measure_shuffle_bytes(str.upper), strict=True
        )
    ]
    assert max(ratios) < 0.85

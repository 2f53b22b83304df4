"""Sliced windows, salted joins and operators built on them match their standard equivalents without task skew."""

import json
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from stagewise.operators.asof import as_of_join
from stagewise.operators.ordering import (
    SLICE_COL,
    GroupSize,
    PreviousNonNull,
    Lead,
    RowNumber,
    RunningMin,
    RunningSum,
    GroupSum,
    in_order,
)
from stagewise.operators.quantiles import compute_exact_quantiles
from stagewise.operators.skew import find_cuts, lookup_join
from stagewise.schemas import LONG, TEXT, build_schema
from stagewise.sources.scratch import stash
from stagewise.sources.tables import create_literal_df
from tests.support.compare import assert_same_rows, get_physical_plan

ROW_SCHEMA = build_schema(key=TEXT, turn=LONG, label=TEXT, amount=LONG)


def make_skewed_rows(hot_keys, copies=0):
    """Generate skewed rows. Rows with equal sort keys have the same amount, as ``in_order`` requires."""
    rng = random.Random(3)
    rows = []
    for _ in range(9_000):
        key = rng.choice([*hot_keys, f"key {rng.randrange(500)}"])
        turn = rng.choice([None, *[rng.randrange(-2_000, 2_000)] * 99])
        label = rng.choice([None, "", 'q"\\', "é", "\U0001f4e6", "～"])
        rows.append(
            (key, turn, label, None if not turn or turn % 3 else turn * 7 % 101 - 50)
        )
    return rows + [(hot_keys[0], 6, "copy", 5)] * copies


def nulls_first_key(values):
    return [(value is not None, value) for value in values]


def reference_window_results(rows, keyed):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: nulls_first_key(row[1:3])):
        groups[row[0] if keyed else None].append(row[1:])
    for key, group_rows in groups.items():
        amounts = [amount for *_, amount in group_rows]
        non_null_amounts = [amount for amount in amounts if amount is not None]
        running_sums = accumulate(amount or 0 for amount in amounts)
        running_mins = accumulate(
            amounts,
            lambda acc, x: x if acc is None else acc if x is None else min(acc, x),
        )
        previous_non_nulls = accumulate(
            [None, *amounts[:-1]], lambda acc, x: acc if x is None else x
        )
        leads = [group_row[:2] for group_row in group_rows[1:]] + [(None, None)]
        totals = (sum(non_null_amounts) if non_null_amounts else None, len(group_rows))
        for index, (group_row, lead, *running_values) in enumerate(
            zip(
                group_rows,
                leads,
                running_sums,
                running_mins,
                previous_non_nulls,
                strict=True,
            )
        ):
            yield (
                *([key] if keyed else []),
                *group_row,
                *lead,
                index + 1,
                *running_values,
                *totals,
            )


@pytest.mark.parametrize(
    ("hot_keys", "copies", "keys"),
    [(["hot", None], 0, ["key"]), (["hot"], 9_000, ["key"]), (["hot"], 0, [])],
    ids=["hot and null keys", "half are copies", "no keys"],
)
def test_measures_match_reference_windows_with_bounded_slice_size(
    spark, hot_keys, copies, keys
):
    rows = make_skewed_rows(hot_keys, copies)
    result = in_order(
        stash(create_literal_df(spark, rows, ROW_SCHEMA)).select(
            *keys, "turn", "label", "amount"
        ),
        keys,
        ["turn", "label"],
        next_turn=Lead("turn"),
        next_label=Lead("label"),
        number=RowNumber(),
        so_far=RunningSum("amount"),
        least=RunningMin("amount"),
        previous=PreviousNonNull("amount"),
        total=GroupSum("amount"),
        size=GroupSize(),
    )
    assert_same_rows(
        result.drop(SLICE_COL), reference_window_results(rows, keyed=bool(keys))
    )
    assert (
        max(Counter(result.select(*keys, SLICE_COL).collect()).values()) < len(rows) / 8
    )


def test_find_cuts_splits_hot_key_evenly_in_large_table(spark):
    df = spark.range(0, 12_000_000, 1, 24).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS turn"
    )
    cuts = find_cuts(df, ["key"], ["turn"])
    boundaries = [0, *(json.loads(point)["turn"] for point in cuts.points), 12_000_000]
    assert len(cuts.hot_hashes) == 1
    assert all(0 < upper - lower < 3_000_000 for lower, upper in pairwise(boundaries))


def test_in_order_handles_empty_input(spark):
    assert (
        in_order(
            create_literal_df(spark, [], ROW_SCHEMA),
            ["key"],
            ["turn"],
            n=RowNumber(),
            m=Lead("turn"),
        ).collect()
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(0, 12_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id % 700, 3)) AS key"
    )
    lookup_df = session.range(400).selectExpr("id AS key", "-id AS looked_up")

    joined_df = lookup_join(skewed_df, lookup_df, "key", how)

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    if how != "left_anti":
        hot_key_partitions = {
            partition_id
            for key, partition_id in joined_df.select(
                "key", spark_partition_id()
            ).collect()
            if key == 1
        }
        assert len(hot_key_partitions) > 1


def test_exact_quantiles_use_nearest_rank(spark):
    rows = make_skewed_rows(["hot"], copies=2_000)
    values_by_key = defaultdict(list)
    for key, turn, *_ in rows:
        if turn is not None:
            values_by_key[key].append(turn)
    expected = [
        (key, *(sorted(values)[-(-p * len(values) // 100) - 1] for p in (25, 99)))
        for key, values in values_by_key.items()
    ]
    df = stash(create_literal_df(spark, rows, ROW_SCHEMA))
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "turn", {"low": 25, "high": 99}), expected
    )


@pytest.mark.parametrize(("strictly_before", "at_five"), [(False, "c"), (True, "a")])
def test_as_of_join_selects_latest_matching_version(spark, strictly_before, at_five):
    history = [
        ("k", 2, "a", 1),
        ("k", 5, "b", 1),
        ("k", 5, "c", 2),
        ("k", 5, "c", 2),
        (None, 1, "x", 1),
    ]
    left_rows = [("k", 1), ("k", 5), ("k", 9), ("k", None), ("other", 9), (None, 9)]
    left_df = create_literal_df(spark, left_rows, build_schema(key=TEXT, turn=LONG))
    joined_df = as_of_join(
        left_df,
        create_literal_df(spark, history, ROW_SCHEMA),
        "key",
        "turn",
        ["amount"],
        strictly_before,
    )
    expected = [
        (*row, label)
        for row, label in zip(
            left_rows, [None, at_five, "c", None, None, None], strict=True
        )
    ]
    assert_same_rows(joined_df.select("key", "turn", "version.label"), expected)

"""Tests for single-edit edges and connected components against brute-force reference implementations."""

import random
from itertools import combinations, product

from stagewise.operators.components import connected_components
from stagewise.operators.spelling import BLOCK, build_single_edit_edges
from stagewise.schemas import LONG, TEXT, build_schema
from stagewise.sources.tables import create_literal_df


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def collect_one_edit_links(spark, strings):
    return build_single_edit_edges(
        create_literal_df(spark, enumerate(strings), build_schema(id=LONG, form=TEXT))
    ).collect()


def test_single_edit_edges_are_valid_and_match_reference_components(spark):
    all_strings = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("abc", repeat=length)
    ]
    strings = random.Random(4).sample(all_strings, 150)
    reference_edges = [
        (i, j)
        for i, j in combinations(range(len(strings)), 2)
        if is_one_edit_apart(strings[i], strings[j])
    ]
    edges = collect_one_edit_links(spark, strings)
    assert all(is_one_edit_apart(strings[i], strings[j]) for i, j in edges)
    assert reference_connected_components(edges) == reference_connected_components(
        reference_edges
    )


def test_detects_single_edit_at_every_position_of_long_string(spark):
    rng, strings = random.Random(5), []
    for length in (BLOCK, BLOCK + 1, 2 * BLOCK + 1):
        for pos, replacement in product(range(length), ("", "0")):
            base = "".join(rng.choices("abcdefgh", k=length))
            strings += [
                base,
                base[:pos] + replacement + base[pos + 1 :],
                base[:pos] + "111" + base[pos + 1 :],
            ]
    assert reference_connected_components(collect_one_edit_links(spark, strings)) == {
        base_id + 1: base_id for base_id in range(0, len(strings), 3)
    }


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(5_000, leaf) for leaf in range(4_000, 6_000)]
    random_edges = [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(180)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:20]
    components_df = connected_components(
        create_literal_df(spark, edges, build_schema(one=LONG, other=LONG))
    )
    assert sorted(components_df.collect()) == sorted(
        reference_connected_components(edges).items()
    )

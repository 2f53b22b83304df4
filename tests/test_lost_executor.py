"""Results are unchanged when part of the shuffle output is lost and Spark recomputes it."""

import pytest

from stagewise.operators.lifecycle import build_stage_intervals
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash
from stagewise.sources.tables import read_orders_and_logs
from tests.support.failures import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "build",
    [
        lambda orders, logs: build_stage_intervals(logs),
        lambda orders, logs: lookup_join(logs, orders, "order_id"),
    ],
    ids=["sliced window", "salted join"],
)
def test_results_are_unchanged_after_partial_shuffle_loss(spark, awkward_dir, build):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    orders, logs = read_orders_and_logs(session, awkward_dir)
    assert_recovers_from_shuffle_loss(build(orders, stash(logs.repartition(6))))

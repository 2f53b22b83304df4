"""Helpers for simulating executor loss in local mode."""

from tests.support.compare import assert_same_rows


def get_shuffle_statuses(spark):
    """Return the map output status of each shuffle, keyed by shuffle ID."""
    statuses = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(statuses.clone())


def drop_alternate_map_outputs(shuffle_status):
    """Unregister every other map output of a shuffle to simulate executor loss. Return the number removed."""
    lost_outputs = list(enumerate(shuffle_status.mapStatuses()))[1::2]
    for map_index, map_status in lost_outputs:
        shuffle_status.removeMapOutput(map_index, map_status.location())
    return len(lost_outputs)


def assert_recovers_from_shuffle_loss(df):
    """Assert that ``df`` returns the same rows after half of each upstream shuffle is lost and recomputed."""
    existing_shuffle_ids = set(get_shuffle_statuses(df.sparkSession))
    expected = df.collect()
    statuses = get_shuffle_statuses(df.sparkSession)
    assert (
        sum(
            drop_alternate_map_outputs(statuses[shuffle_id])
            for shuffle_id in set(statuses) - existing_shuffle_ids
        )
        > 0
    )
    assert_same_rows(df.collect(), expected)

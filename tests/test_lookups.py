from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, collect_column
from tripmart.operators import lookups
from tripmart.operators.lookups import look_up


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_lookup_is_null_safe_and_avoids_temp_column_collisions(
    frame, monkeypatch, most_broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", most_broadcast)
    df = frame(
        "salt int, key string, _key int", (1, "a", 0), (2, None, 0), (3, "unknown", 0)
    )
    lookup_df = frame("key string, note string", ("a", "x"), ("a", "y"), (None, "z"))
    assert_same_rows(
        look_up(df, lookup_df, ["key"], ["salt"]),
        [(1, "a", 0, "x"), (1, "a", 0, "y"), (2, None, 0, "z")],
    )


def test_lookup_salts_skewed_key_when_table_is_too_large_to_broadcast(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).withColumn("key", F.signum("id").cast("bigint"))
    lookup_df = session.range(3).toDF("key")
    assert "BroadcastHashJoin" in physical_plan(look_up(df, lookup_df, ["key"], ["id"]))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    salted_df = look_up(df, lookup_df, ["key"], ["id"])
    assert "Broadcast" not in physical_plan(salted_df)
    assert (
        max(Counter(collect_column(salted_df, F.spark_partition_id())).values()) < 1500
    )

"""Generic operators checked against brute-force answers on small, odd inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join, skew_safe_join
from starhouse.operators.keys import surrogate_key
from starhouse.operators.ranking import top_n


def test_tie_rules(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 8), ("d", 7)], "k string, v bigint")
    assert top_n(df, "v", 2, "row_number").count() == 2
    assert sorted(r.k for r in top_n(df, "v", 2, "rank").collect()) == ["a", "b"]
    assert sorted(r.k for r in top_n(df, "v", 2, "dense_rank").collect()) == ["a", "b", "c"]


def test_top_n_matches_window_ranks_with_nulls(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8])) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    for descending in (True, False):
        order = F.col("v").desc_nulls_first() if descending else F.col("v").asc_nulls_last()
        for ties, fn in (("rank", F.rank()), ("dense_rank", F.dense_rank())):
            expected = {
                (r.k, r.r) for r in df.withColumn("r", fn.over(Window.orderBy(order))).where("r <= 3").collect()
            }
            got = {(r.k, r.r) for r in top_n(df, "v", 3, ties, descending, rank_col="r").collect()}
            assert got == expected, (ties, descending)


def test_surrogate_key_is_dense_and_follows_the_order_across_buckets(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["x", "y", None]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a bigint, b string, c bigint")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("c").asc_nulls_last()]
    keyed = surrogate_key(df, order, "sk", buckets=7).collect()
    assert sorted(r.sk for r in keyed) == list(range(1, 2001))
    by_key = [(r.a, r.b is None, r.b or "", r.c) for r in sorted(keyed, key=lambda r: r.sk)]
    assert by_key == sorted(by_key)


def test_skew_safe_join_equals_plain_join(spark):
    rnd = random.Random(11)
    left_rows = [(rnd.choice([1, 1, 1, 1, 2, 3, None, 99]), i) for i in range(3000)]
    left = spark.createDataFrame(left_rows, "k bigint, i bigint")
    right = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux"), (3, "three"), (None, "none")],
                                  "rk bigint, name string")
    for how in ("left", "inner"):
        plain = left.join(right, F.col("k") == F.col("rk"), how).collect()
        for target in (50, 10**6):
            spread = skew_safe_join(left, right, "k", "rk", how, target_rows=target)
            assert spread.columns == ["k", "i", "rk", "name"]
            assert sorted(map(tuple, plain), key=repr) == sorted(map(tuple, spread.collect()), key=repr)


def test_lookup_join_leaves_the_long_table_in_place(spark):
    left = spark.createDataFrame([(i % 7 or None, i) for i in range(300)], "k bigint, i bigint")
    right = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux"), (None, "none")], "rk bigint, name string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        for how in ("left", "inner"):
            plain = sorted(map(tuple, left.join(right, F.col("k") == F.col("rk"), how).collect()), key=repr)
            for rows, moved in ((4, False), (3, True)):
                joined = lookup_join(left, right, "k", "rk", how, broadcast_rows=rows)
                assert ("SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()) == moved
                assert sorted(map(tuple, joined.collect()), key=repr) == plain
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_no_salted_group_exceeds_the_target(spark):
    from starhouse.operators.joins import heavy_keys, salted

    rows = [(None if i % 5 == 0 else 7 if i % 3 == 0 else i, i) for i in range(30000)]
    df = spark.createDataFrame(rows, "k bigint, i bigint")
    groups = salted(df, "k", heavy_keys(df, "k", 500)).groupBy("k", "_salt").count().collect()
    assert max(g["count"] for g in groups) <= 500
    assert sum(g["count"] for g in groups) == 30000


def test_month_and_year_boundaries(spark):
    from starhouse.functions.dates import month_boundaries, year_boundaries

    df = spark.createDataFrame(
        [(dt.date(2020, 1, 31), dt.date(2020, 2, 1)), (dt.date(2000, 12, 31), dt.date(2020, 1, 1))], "a date, b date"
    )
    got = [tuple(r) for r in df.select(month_boundaries(F.col("a"), F.col("b")), year_boundaries(F.col("a"), F.col("b"))).collect()]
    assert got == [(1, 0), (229, 20)]


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    from starhouse.functions.numeric import ratio

    df = spark.createDataFrame([(201, 200), (1, 8), (-1, 8), (5, 0), (None, 3)], "a bigint, b bigint")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [1.01, 0.13, -0.13, None, None]

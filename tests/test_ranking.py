"""Distributed numbering, ranking and n-tiles equal their single-machine definitions."""

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from margincraft.functions import ranking
from margincraft.plans import jobs, queries


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(5)
    # many ties (including one value held by a third of the rows) and a null-free id
    rows = [(f"id{i:05d}", D(rng.choice([5, 5, 5, 7, 9]) if i % 3 == 0 else rng.randint(0, 400)) / 4) for i in range(3000)]
    return spark.createDataFrame(rows, "id string, v decimal(12,2)"), rows


def test_row_number_over_several_partitions(spark, values):
    df, rows = values
    out = ranking.row_number(df, [F.col("id")], "rn").collect()
    got = {r["id"]: r["rn"] for r in out}
    assert got == {id_: i + 1 for i, (id_, _) in enumerate(sorted(rows))}


def test_rank_keeps_ties_across_partitions(spark, values):
    df, rows = values
    out = {r["id"]: r["rk"] for r in ranking.rank(df, -F.col("v"), "rk").collect()}
    for id_, v in rows:
        assert out[id_] == 1 + sum(1 for _, w in rows if w > v)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 2999])
def test_ntile_sizes_and_order(spark, values, n):
    df, rows = values
    sub = df.orderBy("id").limit(n)
    out = ranking.ntile(sub, [-F.col("v"), F.col("id")], 3, "t").collect()
    expected_order = sorted(sorted(rows)[:n], key=lambda r: (-r[1], r[0]))
    q, r = divmod(n, 3)
    sizes = [q + 1 if i < r else q for i in range(3)]
    expected = {}
    pos = 0
    for tile, size in enumerate(sizes, start=1):
        for id_, _ in expected_order[pos:pos + size]:
            expected[id_] = tile
        pos += size
    assert {row["id"]: row["t"] for row in out} == expected


def test_top_k_with_ties_keeps_boundary_ties(spark):
    rows = [("a", 10), ("b", 9), ("c", 9), ("d", 8), ("e", 7)]
    df = spark.createDataFrame(rows, "id string, v int")
    out = {r["id"]: r["rk"] for r in ranking.top_k_with_ties(df, "v", 2, "rk").collect()}
    assert out == {"a": 1, "b": 2, "c": 2}
    out = {r["id"]: r["rk"] for r in ranking.top_k_with_ties(df, "v", 4, "rk").collect()}
    assert out == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_rank_within_groups_with_their_size(spark):
    rows = [("a", 3), ("a", 3), ("a", 1), ("b", 7), ("b", 9)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = sorted(map(tuple, ranking.rank(df, -F.col("v"), "rk", within=("g",), size="n").collect()))
    assert out == [("a", 1, 3, 3), ("a", 3, 1, 3), ("a", 3, 1, 3), ("b", 7, 2, 2), ("b", 9, 1, 2)]


def test_surrogate_keys_are_distinct_and_positive(spark):
    keys = spark.range(20000).select(F.concat(F.lit("P"), "id").alias("id")).select(ranking.surrogate_key("id").alias("k"))
    assert tuple(keys.agg(F.countDistinct("k"), F.min("k") > 0).first()) == (20000, True)


def test_ranks_tiles_and_marts_start_no_job(spark, sf_small):
    warehouse = queries.warehouse(spark, sf_small)  # reads the files' schemas
    tracker, group = spark.sparkContext.statusTracker(), "plans-only"
    spark.sparkContext.setJobGroup(group, group)
    frames = jobs.mart_frames(warehouse)
    assert len(frames) == 13 and not tracker.getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("others", "others")


def test_several_ranks_at_once(spark, values):
    df, rows = values
    got = ranking.ranks(df, {"low": F.col("v"), "high": -F.col("v")}).collect()
    assert all(r["low"] == 1 + sum(w < r["v"] for _, w in rows) and r["high"] == 1 + sum(w > r["v"] for _, w in rows) for r in got[::50])
    assert len(got) == len(rows)

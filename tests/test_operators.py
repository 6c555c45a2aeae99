"""Tests comparing the general-purpose operators with plain Python on inputs with skewed keys."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypass.operators.cells import cell_mates
from skypass.operators.components import connected_components
from skypass.operators.joins import salt_skewed_keys, skew_join
from skypass.operators.overflights import summarize_fleet
from skypass.operators.partitioning import estimate_partitions, repartition_by_key
from skypass.operators.quantiles import exact_percentiles
from skypass.operators.timeline import asof_join_max, with_adjacent_rows
from tests.builders import at


def test_finds_adjacent_rows_across_empty_buckets(spark):
    rng = random.Random(1)
    minutes = {
        1: sorted(rng.sample(range(-500, 500), 400)),
        2: [-900_000, 3, 4, 80_000],
        3: [0],
    }
    df = spark.createDataFrame(
        [(key, at(minutes=m), m) for key in minutes for m in minutes[key]],
        ["key", "ts", "m"],
    )
    actual = with_adjacent_rows(df, "key", ["ts"], ["m"]).selectExpr(
        "key", "position", "previous.m", "m", "next.m"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (key, k + 1, *[None, *history, None][k : k + 3])
        for key, history in minutes.items()
        for k in range(len(history))
    ]


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("probes_per_task", [2, 1000])
def test_asof_join_matches_full_scan(spark, monkeypatch, strict, probes_per_task):
    monkeypatch.setattr("skypass.operators.timeline.PROBES_PER_TASK", probes_per_task)
    rng = random.Random(2)
    facts = [
        (rng.choice([1, 1, 2]), rng.randrange(0, 300, 5), rng.randrange(1000))
        for _ in range(60)
    ]
    probes = [
        (k, rng.choice([1, 1, 2, 3]), rng.randrange(-20, 400, 5)) for k in range(400)
    ]
    joined = asof_join_max(
        spark.createDataFrame(
            [(k, key, at(minutes=m)) for k, key, m in probes], ["k", "key", "asked"]
        ),
        spark.createDataFrame(
            [(key, at(minutes=m), value) for key, m, value in facts],
            ["key", "since", "value"],
        ),
        "key",
        "asked",
        "since",
        "value",
        strict=strict,
    )
    assert [row.value for row in joined.orderBy("k").collect()] == [
        max(
            (
                value
                for fact_key, since, value in facts
                if fact_key == key and since + strict <= minute
            ),
            default=None,
        )
        for _, key, minute in probes
    ]


def test_skew_join_distributes_hot_key_without_losing_pairs(unfriendly_session):
    df = unfriendly_session.range(900).selectExpr("id", "if(id < 300, 0, id) AS key")
    joined = skew_join(
        df, df.withColumnRenamed("id", "other"), ["key"], by=["id"], tile_rows=8
    )
    pairs = joined.select("id", "other", F.spark_partition_id()).collect()
    assert len(pairs) == len({pair[:2] for pair in pairs}) == 300 * 300 + 600
    assert max(Counter(pair[2] for pair in pairs).values()) < len(pairs) / 3


def test_salting_replicates_only_hot_keys_of_lookup_table(spark):
    facts = spark.range(900).selectExpr("id", "if(id < 300, 0, id) AS key")
    lookup = spark.range(900).toDF("key")
    _, replicated, _ = salt_skewed_keys(
        facts, lookup, facts.groupBy("key").count(), by=["id"], tile_rows=100
    )
    assert replicated.groupBy("key").count().where("count != 1").collect() == [(0, 3)]


def test_self_join_distributes_skewed_cell_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("skypass.operators.cells._OBJECTS_PER_TILE", 33)
    object_cells = spark.range(1500).selectExpr(
        "id AS object_id", "if(id < 1000, -1, id div 2) AS cell", "0 AS tick"
    )
    joined = cell_mates(object_cells, "tick", 8)
    pairs = joined.selectExpr(
        "a.object_id AS a", "b.object_id AS b", "spark_partition_id() AS task"
    )
    pairs_per_task = [row["count"] for row in pairs.groupBy("task").count().collect()]
    assert (
        sum(pairs_per_task)
        == pairs.select("a", "b").distinct().count()
        == 1000 * 999 // 2 + 250
    )
    assert max(pairs_per_task) < sum(pairs_per_task) / 3


def test_repartition_takes_effect_after_aggregation_on_same_key(spark):
    repartitioned = repartition_by_key(
        spark.range(1000).groupBy(F.expr("id div 2 AS key")).count(),
        ["key"],
        partitions=8,
    )
    assert repartitioned.select(F.spark_partition_id()).distinct().count() == 8


def test_partition_count_scales_with_output_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        estimate_partitions(spark.range(0), 10)
        == estimate_partitions(spark.range(1000), 10)
        == cores
    )
    assert (
        29_160 <= estimate_partitions(spark.range(27_000), 4_320_000) < 29_160 + cores
    )


def test_components_of_long_chains_stars_and_cliques(spark):
    nodes = random.Random(3).sample(range(-5000, 5000), 1000)
    chain = nodes[:500]
    star = nodes[500:980]
    clique = nodes[980:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *((a, b) for a in clique for b in clique),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), "a", "b"
    ).collect()
    expected = [
        (node, min(group))
        for group in (chain, star, clique)
        for node in group
        if node != min(group)
    ]
    assert sorted(map(tuple, roots)) == sorted(expected)


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        "wide": rng.lognormal(0, 5, 3000) * rng.choice([-1, 1], 3000),
        "narrow": 7 + rng.random(2000) * 1e-9,
        "repeated": np.repeat([0.0, 1.0, 2.5], [500, 500, 3]),
        "single": np.array([4.0]),
    }
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.95, "most": 1.0}
    df = spark.createDataFrame(
        [(name, float(x)) for name, values in groups.items() for x in values],
        ["name", "x"],
    )
    actual = {
        row.name: row[1:]
        for row in exact_percentiles(df, "name", "x", quantiles).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, list(quantiles.values())), rtol=1e-14
        )


def test_fleet_summary_breaks_ties_by_record_order(spark):
    rows = [
        ("b", 0, 1, 0),
        ("a", 10, 2, 0),
        ("a", 9, 3, 0),
        ("b", 1, 4, 6),
        ("B", 7, 5, 6),
    ]
    summary = summarize_fleet(
        spark.createDataFrame(rows, ["source", "rec_no", "sat_id", "n"]), "n"
    ).first()
    assert tuple(summary) == (5, 12, 0, 6, 2.4, "a", 9, 3, "B", 7, 5)

"""Test the generic operators against brute-force results, with and without data skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from liftledger.operators.components import connected_components
from liftledger.operators.joins import HotKeys, find_hot_values, skew_join, salted_join
from liftledger.operators.learning import fit_probability
from liftledger.operators.ordered import (
    as_of_join,
    add_global_row_number,
    add_group_row_number,
    get_top_n_rows,
)
from tests.support.compare import collect_tuples


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed_rows():
    """Return (id, key, time) rows with repeated times. About half share one key and a tenth have a null key."""
    rng = random.Random(7)
    keys = [3] * 10 + [None] * 2 + list(range(8))
    return [
        (row_id, rng.choice(keys), rng.randrange(40))
        for row_id in rng.sample(range(10**12), 600)
    ]


def create_df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, key int, time int")


def test_global_row_number_is_consecutive_across_partitions(
    spark, skewed_rows, either_path
):
    numbered_df = add_global_row_number(
        create_df(spark, skewed_rows), [F.desc("time"), "id"], "n"
    )
    sorted_rows = sorted(skewed_rows, key=lambda row: (-row[2], row[0]))
    assert collect_tuples(numbered_df.orderBy("n")) == [
        (*row, n) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_group_row_number_restarts_for_each_group(spark, skewed_rows, either_path):
    numbered_df = add_group_row_number(
        create_df(spark, skewed_rows), ["key"], [F.desc("time"), "id"], "n"
    )
    counts_by_key, expected = Counter(), {}
    for row_id, key, _ in sorted(skewed_rows, key=lambda row: (-row[2], row[0])):
        counts_by_key[key] += 1
        expected[row_id] = counts_by_key[key]
    assert sorted(collect_tuples(numbered_df, "id", "n")) == sorted(expected.items())


def test_group_row_number_distributes_hot_key_across_tasks(spark, as_if_large):
    single_group_df = spark.range(4000).withColumn("key", F.lit(1))
    numbered_df = add_group_row_number(
        single_group_df, ["key"], ["id"], "n"
    ).withColumn("task", F.spark_partition_id())
    rows_per_task = Counter(
        task for task, _ in collect_tuples(numbered_df, "task", "n")
    )
    assert len(rows_per_task) >= 4


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_change(spark, skewed_rows, either_path, forward):
    # The changes are sparse enough that some partitions of the hot key contain none.
    changes = [row for row in skewed_rows[:12] if row[1] is not None] + [
        (1, 3, 20),
        (2, 3, 20),
    ]
    changes_df = create_df(spark, changes).withColumnRenamed("id", "change")
    joined_df = as_of_join(
        create_df(spark, skewed_rows), changes_df, ["key"], "time", forward
    )

    def find_nearest_change(key, time):
        sign = 1 if forward else -1
        candidates = [
            (sign * ts, sign * value)
            for value, k, ts in changes
            if k == key and sign * (ts - time) >= 0
        ]
        return sign * min(candidates)[1] if candidates else None

    assert Counter(collect_tuples(joined_df)) == Counter(
        (*row, find_nearest_change(*row[1:])) for row in skewed_rows
    )


def test_top_n_rows_ranks_rows_and_handles_fewer_than_n(spark, as_if_large):
    df = spark.range(100).repartition(5)
    assert collect_tuples(get_top_n_rows(df, [F.desc("id")], 3, "place")) == [
        (99, 1),
        (98, 2),
        (97, 3),
    ]
    assert collect_tuples(get_top_n_rows(df.filter("id < 2"), ["id"], 3, "place")) == [
        (0, 1),
        (1, 2),
    ]


def test_find_hot_values_detects_skew_from_sample(spark):
    df = spark.range(100_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END AS key"
    )
    assert find_hot_values(df, "key", sample_share=0.1) == [-1, -2]
    assert (
        find_hot_values(df.filter("key BETWEEN 0 AND 20"), "key", sample_share=1.0)
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    df = create_df(spark, skewed_rows)
    lookup_df = spark.createDataFrame(
        [(3, "a"), (3, "b"), (4, "c")], "key int, fact string"
    )
    joined_df = salted_join(
        df, lookup_df, ["key"], HotKeys("key", [3, 5], spread_by="id"), how
    )
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(df.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, as_if_large, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(4000).withColumn("key", F.least("id", F.lit(9)))
    lookup_df = spark.range(10).toDF("key")
    joined_df = salted_join(df, lookup_df, ["key"], HotKeys("key", [9], spread_by="id"))
    rows_per_task = Counter(collect_tuples(joined_df.select(F.spark_partition_id())))
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_lets_aqe_split_hot_key_between_aggregations(
    spark, configure, key_type
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(500)).cast(key_type)
    )
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))
    totals_df = (
        skew_join(df, min_ids_df, "key")
        .groupBy("key")
        .agg(F.sum(F.col("id") - F.col("first")))
    )
    assert len(totals_df.collect()) == 501
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], [0.5, 0.5]),
        ([(0.0, 1.0, True), (1.0, 1.0, True)], [0.75, 0.75]),
        ([(0.0, 1.0, False), (1.0, 1.0, True)], [0, 1]),
        ([(0.0, 1.0, False), (0.0, 1.0, True)], [0.5, 0.5]),
    ],
)
def test_fit_probability_handles_degenerate_training_data(spark, examples, expected):
    schema = "x double, constant double, label boolean"
    probability = fit_probability(
        spark.createDataFrame(examples, schema), ["x", "constant"], "label"
    )
    test_df = spark.createDataFrame([(0.0, 1.0, None), (1.0, 1.0, None)], schema)
    assert [p for (p,) in collect_tuples(test_df.select(probability))] == pytest.approx(
        expected, abs=0.05
    )


def test_connected_components_handles_long_chains_and_disjoint_subgraphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-1000, 1000), 150)
    chain = nodes[:80]
    star = nodes[80:149]
    isolated = nodes[149]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        (isolated, isolated),
        (chain[1], chain[0]),
    ]

    roots_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(collect_tuples(roots_df)) == sorted(expected)

"""Test the skew-safe operators against naive reference implementations."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    floor,
    greatest,
    last,
    lit,
    spark_partition_id,
    when,
)
from fleetgauge.operators.graphs import find_component_roots, shortest_paths
from fleetgauge.operators.joins import join_dimension, salted_join
from fleetgauge.operators.quantiles import compute_exact_quantiles
from fleetgauge.operators.sequences import (
    next_non_null,
    previous_non_null,
    running_max,
    running_sum,
    scan,
    scan_by_range,
)
from fleetgauge.runtime import temporary_setting
from tests.build import at, rows, count_values
from tests.compare import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_unsalted_join(spark, how):
    fact_df = spark.range(300).withColumn("key", when(col("id") < 280, col("id") % 3))
    dim_df = spark.createDataFrame(
        [(0, "x"), (0, "y"), (1, "z"), (None, "n")], "key long, name string"
    )
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        salted_df = join_dimension(fact_df, dim_df, ["key"], how, spread_by="id")
    assert_same_rows(salted_df, fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("spread_by", ["id", "key"], ids=["different rows", "copies"])
def test_join_dimension_distributes_hot_key_across_partitions(spark, spread_by):
    fact_df, dim_df = (
        spark.range(count, numPartitions=50).withColumn("key", col("id") * 0)
        for count in (4000, 1)
    )
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = join_dimension(
            fact_df, dim_df.select("key"), ["key"], spread_by=spread_by
        )
        assert (
            max(
                count_values(
                    joined_df.withColumn("task", spark_partition_id()), "task"
                ).values()
            )
            < 2000
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.range(4000).withColumn(
        "key", when(col("id") > 9, greatest("id", lit(3000)))
    )
    right_df = (
        spark.range(2999, 3500).toDF("key").withColumn("copy", explode(lit([1, 2])))
    )
    assert_same_rows(
        salted_join(fact_df, right_df, ["key"], how, spread_by="id"),
        fact_df.join(right_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    fact_df = spark.range(4000).withColumn("key", greatest("id", lit(3900)))
    with (
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        joined_df = salted_join(
            fact_df, spark.range(4000).toDF("key"), ["key"], "inner", spread_by="id"
        )
        assert (
            max(
                count_values(
                    joined_df.withColumn("task", spark_partition_id()), "task"
                ).values()
            )
            < 1300
        )


def test_scan_by_range_numbers_rows_across_partitions(spark):
    numbered_df = scan_by_range(
        spark.range(500).repartition(3), [], ["id"], number=running_sum(lit(1))
    )
    assert numbered_df.filter("number = id + 1").count() == 500


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_scan_matches_windows_partitioned_by_key(spark, block_size):
    rng = random.Random(block_size)
    records = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            position,
            rng.choice([None, None, 1, 5, -3]),
        )
        for position in rng.sample(range(-150, 150), 200)
    ]
    df = spark.createDataFrame(records, "key string, position int, value int")
    actual_df = scan(
        df,
        ["key"],
        col("position"),
        floor(col("position") / block_size),
        before=previous_non_null("value"),
        filled=previous_non_null("value", inclusive=True),
        after=next_non_null("value"),
        total=running_sum("value"),
        peak=running_max("value", inclusive=False),
    )
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "before": last("value", True).over(preceding_window),
        "filled": last("value", True).over(window),
        "after": first("value", True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        "total": F.sum("value").over(window),
        "peak": F.max("value").over(preceding_window),
    }
    assert_same_rows(actual_df, df.withColumns(expected_columns))


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(0)
    groups = {
        str(n): [rng.lognormvariate(0, 3) for _ in range(n)]
        for n in (1, 2, 20, 21, 30_000)
    }
    groups["ties"] = [float(rng.randrange(3)) for _ in range(500)]
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*records, ("empty", None)], "key string, value double")
    actual_df = compute_exact_quantiles(
        df, ["key"], "value", "value", accuracy, median=0.5, p95=0.95
    )
    assert rows(actual_df) == sorted(
        (
            key,
            len(v),
            *(
                sorted(v)[math.ceil(percentile * len(v) / 100) - 1]
                for percentile in (50, 95)
            ),
        )
        for key, v in groups.items()
    )


def test_shortest_paths_match_floyd_warshall(spark):
    rng, nodes = random.Random(3), range(14)
    edges = [
        (rng.choice(nodes), rng.choice(nodes), rng.choice([0, 1, 5, 90]))
        for _ in range(26)
    ]

    def floyd_warshall(weight_fn):
        distances = dict.fromkeys(product(nodes, nodes), math.inf)
        for a, b, cost in edges:
            distances[a, b] = min(distances[a, b], weight_fn(cost))
        for via, a, b in product(nodes, nodes, nodes):
            distances[a, b] = min(
                distances[a, b], distances[a, via] + distances[via, b]
            )
        return distances

    hops = floyd_warshall(lambda _: 1)
    costs = floyd_warshall(lambda cost: cost)
    actual_df = shortest_paths(
        spark.createDataFrame(edges, "source int, target int, cost int")
    )
    assert rows(actual_df) == [
        (a, b, hops[a, b], costs[a, b])
        for a, b in hops
        if a != b and hops[a, b] < math.inf
    ]


def test_finds_connected_components_of_chain_star_and_cycle(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star * 2),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (999, 999),
        (998, None),
    ]
    actual_df = find_component_roots(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert rows(actual_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )

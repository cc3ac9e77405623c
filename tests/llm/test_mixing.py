from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from fleetgauge.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    assign_round_robin_weights,
    water_fill,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)


def test_round_robin_weights_follow_code_point_order_with_nulls_last():
    sources = [None, "b", "\U0001f600", "B", "\uff21", "", "b"]
    weights_df = assign_round_robin_weights(
        documents((0, "", source) for source in sources), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "\uff21": 5,
        "\U0001f600": 2,
        None: 1,
    }


@pytest.mark.parametrize(
    "budget, targets",
    [(8, [5, 2, 1, 0, 0]), (100, [10, 30, 60, 0, 0]), (999, [10, 30, 500, 0, 0])],
    ids=["no cap binds", "the excess caps another source", "all are capped"],
)
def test_water_fill_allocates_budget_within_caps(spark, budget, targets):
    sources_df = spark.sql(
        "FROM VALUES (5d, 10d), (2d, 30d), (1d, 500d), (4d, 0d), (0d, 70d) AS t(weight, cap)"
    )
    assert [
        row.target for row in water_fill(sources_df, budget).collect()
    ] == pytest.approx(targets)


def test_mix_meets_source_targets_regardless_of_partitioning():
    sources = ["a"] * 10 + ["b"] * 300 + [None] * 900
    docs_df = documents(
        (n, prose(n, 1 + n % 20), source) for n, source in enumerate(sources)
    )
    config = MixConfig(assign_round_robin_weights(docs_df, (5, 2, 1)))
    plan_df = plan_mix(docs_df, config)
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum(col("size") * col("copies")).alias("taken"),
        collect_set("copies").alias("copies"),
    )
    null_source, a, b = totals_df.orderBy("source").collect()
    assert a.target == 3 * a.source_size and b.target == pytest.approx(
        2 * null_source.target
    )
    assert a.target + b.target + null_source.target == pytest.approx(
        a.source_size + b.source_size + null_source.source_size
    )
    assert [sorted(source.copies) for source in (a, b, null_source)] == [
        [3],
        [2, 3],
        [0, 1],
    ]
    assert all(
        abs(source.taken - source.target) <= 10 for source in (a, b, null_source)
    )

    expected = Counter({(row.doc_id,): row.copies for row in plan_df.collect()})
    assert (
        collect_row_counts(mix_sources(docs_df.repartition(7), config), "doc_id")
        == expected
    )
    assert (
        collect_row_counts(
            mix_sources(docs_df, MixConfig(config.weights, seed=1)), "doc_id"
        )
        != expected
    )


def test_handles_edge_case_documents(spark):
    rows = [
        (1, None, "blank"),
        (2, " \n", "blank"),
        *[(None, "x y", "small")] * 2,
        (3, "z", "unlisted"),
    ]
    docs_df = with_conflicting_columns(
        documents([*rows, (4, prose(0, 100_000), "large")])
    )
    config = MixConfig(
        spark.sql(
            "FROM VALUES ('blank', 1), ('small', 1), ('large', 1) AS t(source, weight)"
        )
    )
    assert collect_row_counts(
        plan_mix(docs_df, config), "size", "source_size", "target", "copies"
    ) == {
        (0, 0, 0.0, 0): 2,
        (2, 4, 12.0, 3): 2,
        (1, 1, 0.0, 0): 1,
        (100_000, 100_000, 99_993.0, 1): 1,
    }
    assert preserves_conflicting_columns(mix_sources(docs_df, config))


def test_handles_empty_input():
    assert (
        mix_sources(
            documents([]), MixConfig(assign_round_robin_weights(documents([]), (1,)))
        ).count()
        == 0
    )

"""Graph algorithms as iterative joins. Each checkpoints every iteration and runs until convergence."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from fleetgauge.functions.columns import is_true
from fleetgauge.runtime import materialize

PAIR_KEYS = ["source", "target"]
ITERATIONS_PER_CLEANUP = 6


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and ``cost`` for each pair of distinct nodes connected by a directed path.

    ``edges`` has ``source``, ``target`` and a non-negative ``cost``. The two minima may come from different
    paths. Each iteration extends only the pairs improved by the previous one, and writes only the pairs it
    improves. Every few iterations, sources that have converged are removed from the working set.
    """
    one_hop_paths = edges.select(
        *PAIR_KEYS, lit(1).alias("hops"), col("cost").cast("bigint")
    )
    frontier = materialize(
        _min_by_pair([one_hop_paths.filter(col("source") != col("target"))])
    )
    next_edges = frontier.drop("hops").toDF("target", "next", "step")
    converged_paths, known_paths = [], [frontier]
    while not frontier.isEmpty():
        if len(known_paths) > ITERATIONS_PER_CLEANUP:
            active_sources = frontier.select("source").distinct()
            converged_paths.append(
                _min_by_pair(known_paths).join(active_sources, "source", "left_anti")
            )
            known_paths = [
                materialize(
                    _min_by_pair(known_paths).join(
                        active_sources, "source", "left_semi"
                    )
                )
            ]
        frontier = materialize(
            _relax_edges(frontier, next_edges, reduce(DataFrame.union, known_paths))
        )
        known_paths.append(frontier)
    return reduce(DataFrame.union, converged_paths, _min_by_pair(known_paths))


def _min_by_pair(dfs: list[DataFrame]) -> DataFrame:
    paths = reduce(DataFrame.union, dfs)
    return paths.groupBy(PAIR_KEYS).agg(
        *(F.min(name).alias(name) for name in paths.columns if name not in PAIR_KEYS)
    )


def _relax_edges(
    frontier: DataFrame, next_edges: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Extend the frontier by one edge and return the pairs that are new or improve on ``known_paths``."""
    extended = frontier.join(next_edges, "target").select(
        "source",
        col("next").alias("target"),
        (col("hops") + 1).alias("hops"),
        (col("cost") + col("step")).alias("cost"),
    )
    previous = known_paths.withColumns(
        {"known_hops": col("hops"), "known_cost": col("cost")}
    )
    combined = previous.unionByName(
        extended.filter(col("source") != col("target")), allowMissingColumns=True
    )
    is_unchanged = (col("hops") == col("known_hops")) & (
        col("cost") == col("known_cost")
    )
    return (
        _min_by_pair([combined])
        .filter(~is_true(is_unchanged))
        .select(known_paths.columns)
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (``node``, ``other``) edge in both directions."""
    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    return edges.select(inline(both_directions))


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops, orienting each edge so that ``node`` > ``other``."""
    oriented = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return oriented.distinct()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They shorten long chains geometrically and never collect a
    high-degree node's neighbours in one place.
    """
    edges = materialize(deduplicate_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "other")
    joined = edges.join(min_neighbours, "other", "left")
    return joined.select("node", coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    joined = edges.join(_get_min_neighbours(edges), "node")
    return joined.select(
        new_source.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("other") < col("node")).alias("is_leaf"),
        )
    )
    return degrees.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()

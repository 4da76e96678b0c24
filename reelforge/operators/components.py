"""Connected components by randomised contraction.

In each iteration, every node merges into the node with the smallest hash among itself and its
neighbours. This removes a constant fraction of the nodes for any graph topology, so even a long
chain converges in a logarithmic number of iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import Materialized, checkpoint, stage
from reelforge.operators.tasks import coalesce_for_row_count


def find_bipartite_components(
    df: DataFrame, user_col: str, item_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return user and item DataFrames, each with the key, its ``degree`` and its ``component``.

    Keys must not be null. Each component is labelled with the key of one of its items.
    """
    # Link each user's items to one representative item, reducing the graph to items only.
    users = checkpoint(
        df.groupBy(user_col).agg(
            F.count("*").alias("degree"), F.min(item_col).alias("component")
        )
    )
    edges_df = lookup_join(
        df, users.rows.drop("degree"), user_col, "inner", lookup_bytes=users.n_bytes
    )
    labels = find_connected_components(
        edges_df.select(F.col(item_col).alias("a"), F.col("component").alias("b"))
    )
    items_df = df.groupBy(item_col).agg(
        F.count("*").alias("degree"), F.col(item_col).alias("component")
    )
    return _relabel(users.rows, "component", labels), _relabel(
        items_df, "component", labels
    )


def find_connected_components(edges_df: DataFrame) -> Materialized:
    """Return ``node`` and ``label`` for undirected edges ``(a, b)``; connected nodes share a label.

    Nodes that have only self-loops are omitted.
    """
    remaining_edges = stage(_canonicalise_edges(edges_df))
    label_maps = []
    while remaining_edges.count or not label_maps:
        labels_df = _choose_labels(remaining_edges.rows, seed=len(label_maps))
        label_map = checkpoint(coalesce_for_row_count(labels_df, remaining_edges.count))
        label_maps.append(label_map)
        relabelled_a_df = _relabel(remaining_edges.rows, "a", label_map)
        hot_b_keys = HotKeys(remaining_edges.rows, "b")
        relabelled_df = _canonicalise_edges(
            _relabel(relabelled_a_df, "b", label_map, hot_b_keys)
        )
        contracted_edges = stage(
            coalesce_for_row_count(relabelled_df, remaining_edges.count)
        )
        remaining_edges.release()
        remaining_edges = contracted_edges

    labels = label_maps.pop()
    for previous_map in reversed(label_maps):
        labels = replace(
            previous_map, rows=_relabel(previous_map.rows, "label", labels)
        )
    return checkpoint(labels.rows)


def _canonicalise_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_df.filter("a != b").distinct()


def _choose_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    # The first iteration compares node IDs instead of hashes, which fully contracts any star
    # centred on its smallest node.
    hash_a, hash_b = (
        F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("label"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates_df.groupBy("node").agg(F.min_by("label", "hash").alias("label"))


def _relabel(
    df: DataFrame, column: str, labels: Materialized, hot_keys: HotKeys | None = None
) -> DataFrame:
    lookup_df = labels.rows.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    joined_df = lookup_join(
        df, lookup_df, column, lookup_bytes=labels.n_bytes, hot_keys=hot_keys
    )
    return joined_df.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )

"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Siblings split
their parent's budget by weight. A node's shortfall is redistributed to its siblings first, and only
their combined shortfall goes to the parent's siblings. Each source is then sampled in epochs, each
with its own seeded random order, until its budget is met.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.llm.rows import (
    document_key,
    uniform_hash,
    select_documents,
    text_or_empty,
    with_prefix_sum,
)
from reelforge.llm.tables import read_documents
from reelforge.llm.tokens import with_token_count
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import checkpoint, stage

_LEVELS = ("domain", "lang", "source")
_LEAF_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target data mixture.

    ``weights`` maps each level (``domain``, ``lang``, ``source``) to weights by name, relative to
    siblings. Weights default to 1, and 0 excludes a branch. ``domains`` maps each domain to its
    sources; unlisted sources belong to ``other_domain``. The budget is ``total_tokens`` if set,
    otherwise ``corpus_share`` of all tokens. Each document is sampled at most ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    other_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if unknown_levels := set(self.weights) - set(_LEVELS):
            raise ValueError(
                f"Weights are given by {', '.join(_LEVELS)}, not by {sorted(unknown_levels)}."
            )
        all_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            self.max_epochs < 1
            or min(self.corpus_share, self.total_tokens or 0, *all_weights) < 0
        ):
            raise ValueError(
                "A recipe needs at least one epoch, and no negative weight or budget."
            )

    def domain(self) -> Column:
        domain_by_source = {
            source: name for name, sources in self.domains.items() for source in sources
        }
        return _lookup_or_default(domain_by_source, "source", self.other_domain).alias(
            "domain"
        )

    def weight(self, level: str) -> Column:
        weights = {
            name: float(weight) for name, weight in self.weights.get(level, {}).items()
        }
        return _lookup_or_default(weights, level, 1.0)


def _lookup_or_default(
    mapping: Mapping[str, object], column: str, default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(map_col, F.col(column)), F.lit(default))


# The default mixture upweights curated text and lower-resource languages.
DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    weights={
        "domain": {"web": 45, "books": 25, "encyclopedia": 20, "forums": 10},
        "lang": {"en": 50, "de": 18, "fr": 18, "es": 14},
    },
    domains={
        "books": ["src1", "src2", "src3", "src4"],
        "encyclopedia": ["src5", "src6", "src7"],
        "forums": ["src8", "src9", "src10", "src11"],
    },
)


def allocate_budgets(
    leaves: DataFrame, config: MixtureConfig, total_tokens: int
) -> DataFrame:
    """Add ``domain`` and a token ``budget`` to rows of ``lang``, ``source`` and ``leaf_tokens``.

    Budgets sum to ``total_tokens``, up to rounding, unless all leaves are exhausted.
    """

    def with_weight(nodes: DataFrame, level: str) -> DataFrame:
        weight = config.weight(level)
        supply = F.when(weight > 0, F.col("supply")).otherwise(0)
        return nodes.withColumns({"weight": weight, "supply": supply})

    supply = (F.col("leaf_tokens") * config.max_epochs).alias("supply")
    tree = [
        with_weight(
            leaves.select(config.domain(), *_LEAF_KEYS, "leaf_tokens", supply), "source"
        )
    ]
    for depth in (2, 1):
        parents = tree[0].groupBy(*_LEVELS[:depth]).agg(F.sum("supply").alias("supply"))
        tree.insert(0, with_weight(parents, _LEVELS[depth - 1]))

    allocated_df = _allocate_sibling_budgets(
        tree[0].withColumn("budget", F.lit(total_tokens)), ()
    )
    for depth in (1, 2):
        parent_keys = _LEVELS[:depth]
        children = tree[depth].join(
            allocated_df.select(*parent_keys, "budget"), list(parent_keys)
        )
        allocated_df = _allocate_sibling_budgets(children, parent_keys)
    return allocated_df.select(*_LEVELS, "leaf_tokens", "budget")


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Split the parent's ``budget`` by water-filling: each node gets min(supply, rate * weight).

    Siblings are exhausted in order of supply per unit weight. Each row computes the rate that would
    spend the budget if exactly the preceding siblings were exhausted; the maximum is the true rate.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    ordered_window = sibling_window.orderBy(
        F.try_divide("supply", "weight"), _LEVELS[len(parent_keys)]
    )
    exhausted_supply = F.sum("supply").over(ordered_window) - F.col("supply")
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(ordered_window)
        + F.col("weight")
    )
    rates_df = nodes.withColumn(
        "rate", F.try_divide(F.col("budget") - exhausted_supply, remaining_weight)
    )
    share = F.round(F.max("rate").over(sibling_window) * F.col("weight"))
    return rates_df.withColumn("budget", F.least("supply", share).cast("bigint")).drop(
        "rate"
    )


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one row per sample: ``doc_id``, zero-based ``epoch``, leaf columns and ``n_tokens``.

    ``draw`` is the document's sort key within its epoch, and ``budget`` is its leaf's budget. A leaf
    includes every document that starts within its budget, so it overshoots by less than one document.

    A null language or source becomes an empty string, and null or empty text counts as one token.
    Rows are deduplicated on id and text; a null id is treated like any other id. Extra columns are
    ignored, and empty input returns no rows. The result does not depend on partitioning.
    """
    return _sample_documents(docs, config, tokenizer_file).drop("key")


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return the full ``docs`` row for each sample drawn by :func:`sample_mixture`."""
    return select_documents(docs, _sample_documents(docs, config, tokenizer_file))


def _sample_documents(
    docs: DataFrame, config: MixtureConfig, tokenizer_file: str | None
) -> DataFrame:
    keyed_df = docs.select(document_key(), *map(text_or_empty, _LEAF_KEYS), "text")
    metadata = F.min(F.struct(*_LEAF_KEYS, "n_tokens")).alias("facts")
    deduplicated_df = (
        with_token_count(keyed_df, tokenizer_file).groupBy("key").agg(metadata)
    )
    token_counts = stage(
        deduplicated_df.select("key", "facts.*"), n_tokens="zeroifnull(sum(n_tokens))"
    )

    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = round(config.corpus_share * token_counts.figures["n_tokens"])
    leaves = checkpoint(
        token_counts.rows.groupBy(*_LEAF_KEYS).agg(
            F.sum("n_tokens").alias("leaf_tokens")
        )
    )
    budgets = checkpoint(allocate_budgets(leaves.rows, config, total_tokens))
    budgeted_df = lookup_join(
        token_counts.rows,
        budgets.rows,
        _LEAF_KEYS,
        "inner",
        lookup_bytes=budgets.n_bytes,
    )

    # Full epochs include every document, so only the final partial epoch needs to be sorted.
    sort_key = uniform_hash(F.lit(config.seed), "epoch", "key")
    last_epoch = F.expr("int(budget div leaf_tokens)")
    last_epoch_df = budgeted_df.withColumn("epoch", last_epoch).withColumn(
        "draw", sort_key
    )
    offsets_df = with_prefix_sum(
        last_epoch_df, _LEAF_KEYS, ["draw", "key"], F.col("n_tokens"), "start"
    )
    n_epochs = F.expr("epoch + int(start < budget % leaf_tokens)")
    samples_df = offsets_df.filter(n_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1))
    )
    return samples_df.select(
        "key.doc_id",
        "epoch",
        *_LEVELS,
        "n_tokens",
        sort_key.alias("draw"),
        "budget",
        "key",
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    recipe_file: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Sample documents, repeating some as needed, so that token counts follow the target weights.

    ``recipe_file`` is the path to a JSON object with the fields of ``MixtureConfig``.
    """
    config = (
        MixtureConfig(**json.loads(Path(recipe_file).read_bytes()))
        if recipe_file
        else DEFAULT_MIXTURE_CONFIG
    )
    return sample_mixture(read_documents(spark, data_dir), config, tokenizer_file)

"""Naive Bayes genre prediction from title overviews.

The model is a table of ``word``, ``genre``, the ``weight`` that the word adds to the genre's log
probability, and the genre's log ``prior``. The smoothing term is the same for all genres, so it is
omitted and only pairs seen in training need a row. Training is an aggregation and scoring is a
join, so the model scales to any number of words and genres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import tokenize_words
from reelforge.models.evaluation import is_held_out_title, report_quality
from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import checkpoint
from reelforge.plans.store import read_deduplicated_store
from reelforge.sources.saved import Workspace
from reelforge.sources.tables import read_table

# Sentinel token added to every overview. It has zero weight and maps only to the most frequent
# genre, since no other genre can score highest without a matching word.
PRIOR_WORD = ""

# Pseudo-count: each word is assumed to occur in this many extra titles that follow the genre prior.
_SMOOTHING = 10


def _genre_labels() -> Column:
    return F.array_distinct(F.split("genres", ","))


def _explode_words(titles: DataFrame) -> DataFrame:
    vocabulary = F.array_append(
        F.array_distinct(tokenize_words("overview")), PRIOR_WORD
    )
    return titles.withColumn("word", F.explode(vocabulary))


def fit_word_weights(training: DataFrame) -> DataFrame:
    """Fit the model on titles with an ``overview`` and comma-separated ``genres``."""
    pairs = _explode_words(training).select(
        "word", F.explode(_genre_labels()).alias("genre")
    )
    counts = checkpoint(pairs.groupBy("word", "genre").count())
    is_prior = F.col("word") == PRIOR_WORD
    prior_prob = F.col("share")
    smoothed_prior = (F.col("count") + 0.5) / (training.count() + 1)
    priors = checkpoint(
        counts.rows.filter(is_prior).select("genre", smoothed_prior.alias("share"))
    )

    counts_with_priors = lookup_join(
        counts.rows.filter(~is_prior),
        priors.rows,
        "genre",
        lookup_bytes=priors.n_bytes,
        hot_keys=HotKeys(counts.rows, "genre", n_rows=counts.count),
    )
    top_genre = priors.rows.orderBy(prior_prob.desc(), F.desc("genre")).limit(1)
    fallback = top_genre.withColumns({"word": F.lit(PRIOR_WORD), "count": F.lit(0)})
    weight = F.log1p(F.col("count") / (_SMOOTHING * prior_prob))
    return counts_with_priors.unionByName(fallback).select(
        "word", "genre", weight.alias("weight"), F.log(prior_prob).alias("prior")
    )


def predict_genres(titles: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the most likely genre as ``predicted_genre``, which is null only if the model is empty."""
    predictions = (
        lookup_join(
            _explode_words(titles).select("tconst", "word"), weights, "word", "inner"
        )
        .groupBy("tconst", "genre")
        .agg((F.max("prior") + F.sum("weight")).alias("score"))
        .groupBy("tconst")
        .agg(F.max_by("genre", F.struct("score", "genre")).alias("predicted_genre"))
    )
    return titles.join(predictions, "tconst", "left")


def genre_from_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict a genre for enriched titles that are unlabelled or held out, and save the model.

    Held-out accuracy is reported alongside a baseline that always predicts the most frequent genre.
    If ``retrain`` is false, the saved model is reused for scoring.
    """
    overviews = read_deduplicated_store(spark, data_dir).filter(F.col("overview") != "")
    enriched = read_table(spark, data_dir, "title_basics").join(overviews, "tconst")
    titles = checkpoint(enriched.select("tconst", "genres", "overview")).rows
    is_training = F.col("genres").isNotNull() & ~is_held_out_title()

    workspace = Workspace(spark, output_dir)
    model = workspace.table("models/genre_words")
    if retrain:
        model.replace(fit_word_weights(titles.filter(is_training)))
    weights = model.read()
    scored = checkpoint(
        predict_genres(titles.filter(~is_training), weights).drop("overview")
    ).rows

    def accuracy(genre: Column) -> Column:
        return F.avg(F.array_contains(_genre_labels(), genre).cast("int"))

    top_genre = (
        weights.filter(F.col("word") == PRIOR_WORD).agg(F.max("genre")).first()[0]
    )
    report_quality(
        workspace,
        "genre_words",
        scored.filter(F.col("genres").isNotNull()),
        accuracy=accuracy(F.col("predicted_genre")),
        baseline_accuracy=accuracy(F.lit(top_genre).cast("string")),
    )
    return scored

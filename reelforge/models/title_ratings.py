"""Predict a title's public rating from its type, decade, genres and crew.

The model is additive and is stored as a table with one effect per feature. With a feature for every
director and writer it would not fit in one machine's memory, so it is fitted with joins: each step
fits one feature group to the damped mean of the residuals from the previous steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_list_distinct
from reelforge.functions.vectors import clip
from reelforge.models.evaluation import is_held_out_title, report_quality, rmse
from reelforge.operators.counting import union_all
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import checkpoint, stage
from reelforge.plans.catalog import read_titles_and_votes
from reelforge.sources.saved import Workspace
from reelforge.sources.tables import read_table
from reelforge.sources.values import create_small_df

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

_MODEL_SCHEMA = "feature string, effect double"

# Feature shared by all titles; its effect is the mean training label.
INTERCEPT = "mean"

# Feature column and damping (a pseudo-count of zero-residual titles) for each step.
# The "facts" features overlap, so they get a second step before "crew" is fitted to the residuals.
_FIT_STEPS = (("facts", 10), ("facts", 10), ("crew", 3))


def _build_feature_array(group: str, values: Column, weight: float = 1.0) -> Column:
    """Build a ``(feature, share)`` array, splitting ``weight`` evenly across ``values``."""
    features = F.transform(
        values,
        lambda value: F.struct(
            F.concat_ws("=", F.lit(group), value).alias("feature"),
            (weight / F.size(values)).alias("share"),
        ),
    )
    return F.coalesce(features, F.array())


def extract_title_features(titles_df: DataFrame) -> DataFrame:
    """Return ``tconst``, ``average_rating`` and the feature arrays ``facts`` and ``crew``."""
    array_columns = {
        name: split_list_distinct(name) for name in ("genres", "directors", "writers")
    }
    metadata_features = F.concat(
        _build_feature_array("type", F.array("title_type")),
        _build_feature_array("decade", F.array(F.floor(F.col("start_year") / 10))),
        _build_feature_array("genre", F.col("genres")),
    )
    crew_features = F.concat(
        _build_feature_array("director", F.col("directors")),
        _build_feature_array("writer", F.col("writers"), weight=0.3),
    )
    return titles_df.withColumns(array_columns).select(
        "tconst",
        "average_rating",
        metadata_features.alias("facts"),
        crew_features.alias("crew"),
    )


def fit_effects(train_df: DataFrame) -> DataFrame:
    """Fit one ``effect`` per ``feature`` from titles with features and an ``average_rating``."""
    midpoint = F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
    mean = train_df.agg(F.coalesce(F.avg("average_rating"), midpoint)).first()[0]
    effect_dfs = [
        create_small_df(train_df.sparkSession, [(INTERCEPT, mean)], _MODEL_SCHEMA)
    ]
    fitted_df = train_df.withColumn("estimate", F.lit(mean))
    n_bytes = 0
    for features_col, damping in _FIT_STEPS:
        weighted_residual = F.col("share") * (
            F.col("average_rating") - F.col("estimate")
        )
        step_effects = checkpoint(
            fitted_df.select("average_rating", "estimate", F.inline(features_col))
            .groupBy("feature")
            .agg(
                (F.sum(weighted_residual) / (F.sum("share") + damping)).alias("effect")
            )
        )
        effect_dfs.append(step_effects.rows)
        n_bytes += step_effects.n_bytes
        fitted_df = train_df.join(
            _sum_feature_effects(train_df, union_all(effect_dfs), n_bytes), "tconst"
        )
    return union_all(effect_dfs).groupBy("feature").agg(F.sum("effect").alias("effect"))


def _sum_feature_effects(
    titles_df: DataFrame, effects_df: DataFrame, n_bytes: float | None = None
) -> DataFrame:
    intercept = F.array(
        F.struct(F.lit(INTERCEPT).alias("feature"), F.lit(1.0).alias("share"))
    )
    features_df = titles_df.select(
        "tconst", F.inline(F.concat(intercept, "facts", "crew"))
    )
    return (
        lookup_join(features_df, effects_df, "feature", "inner", lookup_bytes=n_bytes)
        .groupBy("tconst")
        .agg(F.sum(F.col("share") * F.col("effect")).alias("estimate"))
    )


def predict_ratings(titles_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Return ``tconst``, ``average_rating`` and ``predicted``. Unseen features are ignored."""
    predicted = clip(F.col("estimate"), LOWEST_RATING, HIGHEST_RATING).alias(
        "predicted"
    )
    scored_df = titles_df.join(_sum_feature_effects(titles_df, effects_df), "tconst")
    return scored_df.select("tconst", "average_rating", predicted)


def title_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the public rating of unrated and held-out titles, and save the model.

    The held-out RMSE is reported alongside a mean-rating baseline. If ``retrain`` is false, the
    saved model is reused for scoring.
    """
    basics_df, votes_df = read_titles_and_votes(spark, data_dir)
    crew_df = read_table(spark, data_dir, "title_crew")
    titles_df = stage(
        extract_title_features(
            basics_df.join(votes_df, "tconst", "left").join(crew_df, "tconst", "left")
        )
    ).rows
    is_training = F.col("average_rating").isNotNull() & ~is_held_out_title()

    workspace = Workspace(spark, output_dir)
    model_table = workspace.table("models/title_rating_effects")
    if retrain:
        model_table.replace(fit_effects(titles_df.filter(is_training)))
    effects_df = model_table.read()
    scored_df = checkpoint(
        predict_ratings(titles_df.filter(~is_training), effects_df)
    ).rows
    mean = effects_df.filter(F.col("feature") == INTERCEPT).first().effect
    report_quality(
        workspace,
        "title_rating_effects",
        scored_df.filter(F.col("average_rating").isNotNull()),
        rmse=rmse("average_rating", F.col("predicted")),
        baseline_rmse=rmse("average_rating", F.lit(mean)),
    )
    return scored_df

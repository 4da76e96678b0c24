"""Toxicity scoring with a weighted lexicon.

Each text is normalised to undo obfuscated spellings and matched against the lexicon. The weights of
the matches outside exception phrases are summed and normalised by length, and a logistic function
maps the result to a score. The lexicon and the logistic parameters can be supplied, or learned from
labelled documents in any language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.lexicon import STEM_WILDCARD, LexiconMatcher
from reelforge.llm.order_minhash import OrderMinHash
from reelforge.llm.tables import read_corpus, read_documents
from reelforge.llm.words import slice_text_batches
from reelforge.operators.counting import union_all
from reelforge.operators.lineage import stage
from reelforge.sources.values import create_small_df

TOXICITY_THRESHOLD = 0.7

# Common English insults. Terms that also have a harmless meaning get half weight.
INSULTS = dict.fromkeys(
    (
        "asshole*",
        "bitch",
        "cretin",
        "dickhead*",
        "dimwit*",
        "douchebag*",
        "dumbass*",
        "halfwit*",
        "idiot",
        "idiots",
        "imbecile*",
        "jackass",
        "moron",
        "morons",
        "nitwit*",
        "scumbag*",
    ),
    1.0,
) | dict.fromkeys(
    ("bastard", "dumb", "jerk", "loser", "pathetic", "scum", "stupid"), 0.5
)

# Harmless phrases that contain a potential insult and would otherwise be false positives.
EXCEPTIONS = (
    "circus clown",
    "class clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage collection",
    "garbage truck",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Priors: one word in a thousand is abusive, as are most of the known insults. An abusive word
# multiplies the odds that its document is toxic by fifty.
_PRIOR_ODDS = 1e-3
_KNOWN_TERM_ODDS = 10
_LIFT = 50
_MIN_WEIGHT = 0.05
_STEM_LENGTH_RANGE = 4, 10

# Added to every word count so that a single ambiguous word does not flag a short text as toxic.
_LENGTH_PADDING = 100

# A coarse sketch, so that near-duplicates still collide after many edits.
_NEAR_DUPLICATE_MINHASH = OrderMinHash(n_words=2, n_sampled=2, n_entries=6)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of words, stems or phrases (1 = clear insult) and its logistic parameters.

    The score depends only on the text, which is never truncated. A null or empty text has no
    matches and gets the minimum score.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 80.0

    def density(self, text: Column) -> Column:
        """Return the total match weight divided by the square root of the padded word count.

        The square root keeps abuse in a long text from being diluted.
        """

        @F.arrow_udf("double")
        def lexicon_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(self.weights, self.exceptions)

            def compute_density(value: pa.Scalar) -> float:
                normalized = matcher.fold(value.as_py())
                return matcher.weigh(normalized) / math.sqrt(
                    normalized.count(" ") - 1 + _LENGTH_PADDING
                )

            for texts in batches:
                yield pa.array(map(compute_density, texts), pa.float64())

        return lexicon_density(text)

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1; higher means more likely toxic."""
        return _sigmoid(self.intercept + self.slope * self.density(text))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above ``threshold``) for every row.

    Rows with a null or duplicate id are scored normally. Extra columns are ignored.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(model.score(F.col("text")) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known: Mapping[str, float] | None = None,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_per_class: int = 25_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit and calibrate a lexicon of up to ``max_terms`` words and stems from ``labels.toxic``.

    The lexicon is seeded with the ``known`` terms (lowercase, with weights from 0 to 1), which the
    labels may reinforce or override. Training uses a deterministic sample of at most
    ``max_per_class`` documents per class. Labels that are null or have no matching document are
    ignored. An id with conflicting labels counts as toxic, and an id with several texts uses the
    lexicographic maximum. Unless both classes are present, the lexicon is just the known terms.
    """
    model = ToxicityModel(dict(known or {}), tuple(exceptions))
    examples = stage(
        _sample_training_examples(docs, labels, max_per_class),
        n_toxic="count_if(toxic)",
    )
    if 0 < examples.figures["n_toxic"] < examples.count:
        features = stage(_extract_features(examples.rows, model))
        sample_weights = F.broadcast(stage(_weight_near_duplicates(features.rows)).rows)
        weights = _compute_term_weights(
            features.rows.join(sample_weights, "doc_id"), model.weights, max_terms
        )
        features.release()
        model = _calibrate_model(
            replace(model, weights=weights),
            examples.rows.join(sample_weights, "doc_id"),
        )
    examples.release()
    return model


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = union_all(
        deduplicated.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _extract_features(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Extract each example's distinct ``terms`` and MinHash ``entries`` for near-duplicate detection."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher({}, model.exceptions)
        for batch in slice_text_batches(batches):
            normalized = map(matcher.fold, batch["text"].to_pylist())
            terms = [list(set(matcher.unexcused_words(text))) for text in normalized]
            entries = _NEAR_DUPLICATE_MINHASH.sketches(
                _NEAR_DUPLICATE_MINHASH.shingles(batch["text"])
            )
            columns = [
                batch["doc_id"],
                batch["toxic"],
                pa.array(terms, pa.list_(pa.string())),
            ]
            yield pa.record_batch(
                [*columns, entries], ["doc_id", "toxic", "terms", "entries"]
            )

    schema = "doc_id bigint, toxic boolean, terms array<string>, entries array<bigint>"
    return examples.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(
        featurize_batches, schema
    )


def _weight_near_duplicates(features: DataFrame) -> DataFrame:
    """Weight each example by the inverse size of its largest MinHash bucket within its class.

    Otherwise every word of a heavily duplicated toxic text would look abusive.
    """
    exploded = features.select("doc_id", "toxic", F.explode("entries").alias("entry"))
    bucket_sizes = exploded.groupBy("toxic", "entry").count().filter("count > 1")
    with_sizes = exploded.join(
        F.broadcast(bucket_sizes), ["toxic", "entry"], "left"
    ).fillna({"count": 1})
    return with_sizes.groupBy("doc_id").agg((1 / F.max("count")).alias("share"))


def _aggregate_term_votes(features: DataFrame, known: Mapping[str, float]) -> DataFrame:
    """Sum the ``toxic`` and ``clean`` votes for each ``term``.

    A known term starts with one vote, split between the classes by its weight. A word contributes
    all its clean votes to its stems, but at most one toxic vote. Stems also match unseen words, so
    a stem must be supported by several abusive words and match no common harmless one.
    """
    words = features.withColumn("term", F.explode("terms")).groupBy("term")
    words = words.agg(
        F.sum(_class_vote(True)).alias("toxic"),
        F.sum(_class_vote(False)).alias("clean"),
    )
    min_length, max_length = _STEM_LENGTH_RANGE
    lengths = F.sequence(
        F.lit(min_length), F.least(F.length("term"), F.lit(max_length))
    )
    stems = F.transform(
        lengths, lambda n: F.concat(F.left("term", n), F.lit(STEM_WILDCARD))
    )
    stems = F.when(F.length("term") >= min_length, stems).otherwise(F.array())
    forms = F.posexplode(F.array_prepend(stems, F.col("term"))).alias("form_no", "form")
    observed_votes = words.select(forms, "toxic", "clean").selectExpr(
        "form AS term", "if(form_no = 0, toxic, least(toxic, 1)) AS toxic", "clean"
    )
    prior_votes = create_small_df(
        features.sparkSession,
        [(term, float(weight), 1.0 - weight, True) for term, weight in known.items()],
        "term string, toxic double, clean double, is_known boolean",
    )
    totals = (F.sum(column).alias(column) for column in ("toxic", "clean"))
    is_known = F.max("is_known").alias("is_known")
    return (
        union_all([observed_votes, prior_votes]).groupBy("term").agg(*totals, is_known)
    )


def _class_vote(label: bool) -> Column:
    return F.when(F.col("toxic") == label, F.col("share")).otherwise(0)


def _compute_term_weights(
    features: DataFrame, known: Mapping[str, float], max_terms: int
) -> dict[str, float]:
    """Weight each term by its posterior probability of being abusive times its toxic vote share."""
    n_terms = F.size("terms") + 1
    class_totals = (F.sum(_class_vote(label) * n_terms) for label in (True, False))
    toxic_total, clean_total = features.agg(*class_totals).first()
    neutral_rate, abusive_rate = (
        lift * toxic_total / (lift * toxic_total + clean_total) for lift in (1, _LIFT)
    )

    log_odds = (
        F.log(F.when(F.col("is_known"), _KNOWN_TERM_ODDS).otherwise(_PRIOR_ODDS))
        + F.col("toxic") * math.log(abusive_rate / neutral_rate)
        + F.col("clean") * math.log((1 - abusive_rate) / (1 - neutral_rate))
    )
    weight = F.round(_sigmoid(log_odds) * F.expr("toxic / (toxic + clean)"), 6).alias(
        "weight"
    )
    weighted = (
        _aggregate_term_votes(features, known)
        .select("term", weight)
        .filter(F.col("weight") >= _MIN_WEIGHT)
    )
    return dict(weighted.orderBy(F.desc("weight"), "term").take(max_terms))


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the intercept and slope by grid search.

    Weak regularisation towards the model's current values handles underdetermined fits.
    """
    density = F.round(F.least(model.density(F.col("text")), F.lit(1.0)), 3).alias(
        "density"
    )
    histogram = (
        examples.select(density, "toxic", "share")
        .groupBy("density", "toxic")
        .sum("share")
    )
    densities, is_toxic, sample_weights = np.array(sorted(histogram.collect()), float).T

    def loss(params: tuple[float, float]) -> float:
        intercept, slope = params
        negative_margins = (1 - 2 * is_toxic) * (intercept + slope * densities)
        penalty = (
            math.log(slope / model.slope) ** 2
            + ((intercept - model.intercept) / 4) ** 2
        )
        return sample_weights @ np.logaddexp(0, negative_margins) + penalty

    slopes = np.geomspace(10, 320, 41).tolist()
    intercepts = np.linspace(-10, 0, 41).tolist()
    intercept, slope = min(((a, b) for a in intercepts for b in slopes), key=loss)
    return replace(model, intercept=intercept, slope=slope)


def is_held_out() -> Column:
    """Return whether a document is in the third of the corpus held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_on_training_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a model seeded with ``INSULTS`` on the ``labels`` table, excluding held-out documents."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(docs, labels, known=INSULTS)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    scored = score_documents(
        docs, fit_on_training_labels(spark, docs, data_dir), threshold
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )

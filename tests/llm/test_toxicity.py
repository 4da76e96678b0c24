"""The insults and their obfuscated spellings in this module are synthetic test data."""

import pytest

from reelforge.llm.lexicon import LexiconMatcher
from reelforge.llm.tables import read_corpus
from reelforge.llm.toxicity import (
    INSULTS,
    ToxicityModel,
    drop_toxic,
    fit_on_training_labels,
    fit_toxicity,
    is_held_out,
    score_documents,
    toxicity_scores,
)
from reelforge.sources.values import create_small_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_words
from tests.support import assert_rows_equal

WEIGHTS = {"idiot": 1.0, "loser": 2.0, "trash": 4.0, "stupid": 8.0, "get lost": 16.0}


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("IDIOT!! idiot, idiot", 3),
        ("1d107 1o5er tr@sh $tupid", 15),
        ("іdіоt ｌｏｓｅｒ 𝐭𝐫𝐚𝐬𝐡 stu\u200bpid", 15),
        ("@idiot loser123 trash$$$", 7),
        ("get...\n lost", 16),
        ("idiotic closer 1051 trashy", 0),
        ("a trash can, and trash", 4),
        ("", 0),
        (None, 0),
    ],
)
def test_matches_obfuscated_terms(text, weight):
    matcher = LexiconMatcher(WEIGHTS, ["trash can"])
    assert matcher.weigh(matcher.fold(text)) == weight


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("idiots 1d10t1c", 2),
        ("idiot", 4),
        ("idiom covidiot", 0),
        ("idiot proof, idiotic", 1),
    ],
)
def test_stems_match_word_prefixes_without_double_counting(text, weight):
    matcher = LexiconMatcher(
        {"idiot*": 1.0, "idioti*": 0.5, "idiot": 4.0, "*": 9.0}, ["idiot proof"]
    )
    assert matcher.weigh(matcher.fold(text)) == weight


def fit_toxicity_model(spark, toxic_words, clean_words, **options):
    """Fit a model on non-toxic filler texts, one ending in each given word, plus 200 plain ones."""
    last_words = [*toxic_words, *clean_words, *[""] * 200]
    rows = [
        (n, " ".join([*generate_words(40, n), word]))
        for n, word in enumerate(last_words)
    ]
    label_rows = [(n, int(n < len(toxic_words))) for n in range(len(last_words))]
    labels_df = create_small_df(spark, label_rows, "doc_id bigint, toxic int")
    return fit_toxicity(make_documents_df(spark, rows), labels_df, **options)


def test_learns_stem_only_with_many_toxic_variants_and_no_clean_variant(spark):
    suffixes = ["", "s", "ed", "ing", "er", "est", "ish", "y"]
    toxic_words = [
        stem + suffix for stem in ("wuzzock", "chawq") for suffix in suffixes
    ]
    matcher = LexiconMatcher(
        fit_toxicity_model(
            spark, toxic_words + ["xyzzy"] * 9, ["chawqboard"] * 40
        ).weights
    )
    weights = {
        word: matcher.weigh(f" {word} ") for word in ("wuzzockhood", "chawqs", "xyzzyx")
    }
    assert weights == {
        "wuzzockhood": pytest.approx(1, abs=0.01),
        "chawqs": 0,
        "xyzzyx": 0,
    }


def test_keeps_seed_terms_unless_contradicted_by_labels(spark):
    seed_weights = {"nitwit": 1.0, "jerk": 0.5, "dumb": 0.5}
    weights = fit_toxicity_model(
        spark, ["dumb"] * 20, ["jerk"] * 20, known=seed_weights
    ).weights
    assert weights["nitwit"] > 0.9 and weights["dumb"] > 0.9 and "jerk" not in weights


def test_seed_lexicon_filters_common_insults_without_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, "shut up, you 1mbeciles"), (2, "a stupid mistake of mine")]
    )
    model = fit_toxicity(
        docs_df, create_small_df(spark, [], "doc_id bigint, toxic int"), known=INSULTS
    )
    assert_rows_equal(drop_toxic(docs_df, model).select("doc_id"), [(2,)])


def test_scores_are_length_normalised_and_cover_full_text(spark):
    filler = "fine " * 100_000
    model = ToxicityModel({"idiot": 1.0})
    rows = [
        (1, "you idiot"),
        (2, filler + "idiot"),
        (3, filler + "idiot " * 100),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = make_documents_df(spark, rows)
    scored_df = (
        score_documents(docs_df, model).filter("score BETWEEN 0 AND 1").drop("score")
    )
    assert_rows_equal(
        scored_df, [(doc_id, int(doc_id in (1, 3))) for doc_id, _ in rows]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == len(rows) - 2


def test_near_duplicate_documents_do_not_inflate_term_weights(spark):
    rows = [
        (n, " ".join(generate_words(60, n)) + " grumblewort" * (n < 20))
        for n in range(200)
    ]
    rows += [
        (n, " ".join([*generate_words(60, "copied"), "grumblewort", f"x{n}"]))
        for n in range(200, 300)
    ]
    label_rows = [(n, int("grumblewort" in text)) for n, text in rows]
    label_rows += [
        (0, 1),
        (None, 1),
        (5, None),
        (901, 0),
        (903, 0),
        (904, 0),
        (5000, 1),
    ]
    labels_df = create_small_df(spark, label_rows, "doc_id bigint, toxic int")
    model = fit_toxicity(
        make_documents_df(spark, [*rows, *EDGE_CASE_DOCUMENTS]), labels_df
    )
    assert [term for term, weight in model.weights.items() if weight > 0.9] == [
        "grumblewort"
    ]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs_df = (
        spark.range(90).toDF("doc_id").withColumn("toxic", is_held_out().cast("int"))
    )
    docs_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = docs_df.selectExpr(
        "doc_id", "if(toxic = 1, concat('grumblewort ', doc_id), 'hi') AS text"
    )
    assert fit_on_training_labels(spark, docs_df, str(tmp_path)).weights == INSULTS


def test_empty_input_returns_empty_model_and_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    model = fit_toxicity(
        docs_df, create_small_df(spark, [], "doc_id bigint, toxic int")
    )
    assert model.weights == {} and score_documents(docs_df, model).count() == 0


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = toxicity_scores(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    counts = (
        predictions_df.filter("held_out")
        .groupBy("toxic", "predicted")
        .count()
        .collect()
    )
    confusion = {(0, 1): 0, (1, 0): 0} | {
        (toxic, predicted): count for toxic, predicted, count in counts
    }
    assert confusion[1, 1] >= 0.97 * (confusion[1, 1] + confusion[0, 1]), confusion
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]), confusion

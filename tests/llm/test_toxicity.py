"""Test toxicity features against hand-computed values and model scores on unseen documents."""

import math
import random

import pytest
from pyspark.sql.functions import col

from atalaya.llm import queries
from atalaya.llm.toxicity import ToxicityModel
from atalaya.llm.toxicity_features import FEATURES, extract_dense_features
from tests.llm.made_up import assert_columns_preserved, documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def _make_text(doc_id: int, suffixes: str) -> str:
    """Generate text, adding variants of a fake, out-of-lexicon insult to every fifth document."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 80).split()
    for position in rng.sample(range(80), rng.randint(2, 6) if doc_id % 5 == 0 else 0):
        words[position] = "grobnik" + rng.choice(suffixes)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(doc_id, _make_text(doc_id, "aeo")) for doc_id in range(400)]
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (5, 1), (9999, 1)]
    return ToxicityModel.fit(
        docs_df,
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
        trees=8,
    )


def test_dense_features_match_hand_computed_values(spark, model):
    texts = ["YOU are such an 1d10t!! Really, a loser.", "you", "idiot", None]
    features = extract_dense_features(col("text"), model.lexicon)
    rows = documents(spark, enumerate(texts)).coalesce(1).select(features).collect()
    toxic_features, pronoun_features, insult_features, null_features = (
        dict(zip(FEATURES, values)) for (values,) in rows
    )
    assert {name: value for name, value in toxic_features.items() if value} == {
        "log_words": math.log(8),
        **dict.fromkeys(["seed_burst", "strong_burst"], 2),
        **dict.fromkeys(["seed_density", "strong_density"], 2 / 8),
        **dict.fromkeys(
            ["second_person_rate", "capitals_rate", "obfuscation_rate"], 1 / 8
        ),
        **dict.fromkeys(["exclamation_rate", "punctuation_run_rate"], 1 / 8),
        "second_person_proximity": 1 / 4,
        "obfuscated_insult_rate": 1 / 8,
    }
    assert (
        pronoun_features["second_person_proximity"]
        == insult_features["second_person_proximity"]
        == 0
    )
    assert set(null_features.values()) == {0}


def test_drops_unseen_insult_variants_and_keeps_clean_documents(spark, model):
    docs_df = documents(
        spark, [(doc_id, _make_text(doc_id, "iuy")) for doc_id in range(1000, 1200)]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id % 5 > 0").collect()
    )


def test_calibration_curve_is_non_decreasing(model):
    curve = list(model.calibration.predictions)
    assert curve == sorted(curve) and (curve[0], curve[-1]) == (0, 1)


def test_handles_edge_cases_and_empty_input(model, odd_docs, no_docs):
    scored_df = model.score(odd_docs)
    scores_by_text = {}
    for row in scored_df.collect():
        assert (
            0 <= row.score < 0.5
            and scores_by_text.setdefault(row.text or "", row.score) == row.score
        )
    assert_columns_preserved(scored_df, {"score"})
    assert_columns_preserved(model.drop_toxic(odd_docs), set())
    assert model.score(no_docs).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(1, 0), (4, 0)], 0.0), ([(4, 1)], 1.0)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(
    spark, odd_docs, labels, score
):
    fitted_model = ToxicityModel.fit(
        odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert {row.score for row in fitted_model.score(odd_docs).collect()} == {score}


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    scores_df = queries.toxicity_scores(spark, medium_dir)
    held_out_pdf = scores_df.filter("held_out").join(labels_df, "doc_id").toPandas()
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.6
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.03

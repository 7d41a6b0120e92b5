"""Test language identification against naive Bayes on unhashed n-grams and on held-out data."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from atalaya.llm import queries
from atalaya.llm.language import LanguageModel
from tests.llm.made_up import assert_columns_preserved, documents, generate_text

SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ka", "ли", "жу"],
    "cc": ["lo", "mi", "語"],
}


def _count_ngrams(text: str) -> Counter:
    padded = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + "   "
    ngrams = (
        padded[end - n : end] for end in range(3, len(padded) + 1) for n in (1, 2, 3)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_posteriors_match_reference_naive_bayes(spark):
    labels = ["aa", "aa", "bb", "cc"]
    training_rows = [
        (doc_id, generate_text(doc_id, 30, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in training_rows:
        counts[lang] += _count_ngrams(text)
    vocabulary = set().union(*counts.values())

    def compute_log_score(text: str, lang: str) -> float:
        total = counts[lang].total() + 0.1 * len(vocabulary)
        known_ngrams = [
            ngram for ngram in _count_ngrams(text).elements() if ngram in vocabulary
        ]
        log_likelihood = sum(
            math.log((counts[lang][ngram] + 0.1) / total) for ngram in known_ngrams
        )
        return math.log(labels.count(lang) / len(labels)) + log_likelihood

    model = LanguageModel.fit(documents(spark, training_rows))
    for row in model.predict(
        documents(spark, enumerate(["Ka!", "lo, MI", "ЖУ", "q"]))
    ).collect():
        joint_probs = {
            lang: math.exp(compute_log_score(row.text, lang)) for lang in SYLLABLES
        }
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        assert row.score == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
        )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    predictions_pdf = (
        queries.language_predictions(spark, medium_dir)
        .join(docs_df, "doc_id")
        .toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == docs_df.count()
        and 0.2 < predictions_pdf.held_out.mean() < 0.3
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.97


def test_scores_long_text_without_truncation_and_breaks_ties_alphabetically(spark):
    training_rows = [(1, "kalo", "aa"), (2, "жули", "cc"), (3, "жули", "bb")]
    docs_df = documents(spark, [(1, "kalo " * 40_000 + "жули " * 41_000)])
    row = LanguageModel.fit(documents(spark, training_rows)).predict(docs_df).first()
    assert (row.lang_pred, row.score) == ("bb", 0.5)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = LanguageModel.fit(odd_docs)
    predictions_df = model.predict(odd_docs)
    for row in predictions_df.collect():
        expected = ("und", 0.0) if row.doc_id in (1, 2, 3, -6) else ("xx", 1.0)
        assert (row.lang_pred, row.score) == expected
    assert_columns_preserved(predictions_df, {"score"})
    assert model.predict(no_docs).collect() == []
    untrained_model = LanguageModel.fit(no_docs)
    assert {row.lang_pred for row in untrained_model.predict(odd_docs).collect()} == {
        "und"
    }


def test_fit_raises_when_max_languages_is_exceeded(spark):
    docs_df = spark.range(5).select(lit("a").alias("text"), col("id").alias("lang"))
    with pytest.raises(ValueError, match="more than 4 languages"):
        LanguageModel.fit(docs_df, max_languages=4)

"""Test URL parsing, rule matching and scoring consistency with MLlib. All URLs are fake."""

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import col, lit, log

from atalaya.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    hashed_ngrams,
    classify_urls,
)
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

LABELLED_URLS_SCHEMA = "url string, blocked int"
RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(ALLOW, "a.test", "/x"),
    Rule(BLOCK, "test", "/xyz"),
]


def _generate_labelled_urls(seed: int) -> list[tuple[str, int]]:
    templates = [
        "https://{}.test/news",
        "http://{}-casino.test/",
        "https://{}.test/buy-pills/7",
    ]
    names = generate_text(seed, 90).split()
    return [
        (templates[i % 3].format(name), int(i % 3 > 0)) for i, name in enumerate(names)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(
        spark.createDataFrame(
            [*_generate_labelled_urls(1), (None, 1), ("x", None)], LABELLED_URLS_SCHEMA
        )
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/Á?q=/#": (
            "www.example.org",
            "/es/Á",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "a://É.org:80/\nb://c#d": ("É.org:80", "/\nb://c", None, ALLOW),
        "://a.test/xyz": ("a.test", "/xyz", "test/xyz", BLOCK),
        "://org/" + "x" * 100_000: ("org", "/" + "x" * 100_000, "org/", ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    urls_df = with_conflicting_columns(
        spark.createDataFrame(list(zip(expected)) * 2, "url string")
    )
    untrained_model = UrlModel.fit(spark.createDataFrame([], LABELLED_URLS_SCHEMA))
    classified_df = classify_urls(
        urls_df.withColumn("host", lit(7)), untrained_model, RULES
    )
    rows = collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict")
    assert len(rows) == 2 * len(expected) and all(
        row[1:] == expected[row[0]] for row in rows
    )
    assert_columns_preserved(classified_df, {"score"})
    assert classify_urls(urls_df.limit(0), untrained_model).collect() == []


def test_classifies_unseen_urls_by_host_and_path_without_udfs_or_shuffle(
    spark, model, capsys
):
    classified_df = classify_urls(
        spark.createDataFrame(_generate_labelled_urls(2), LABELLED_URLS_SCHEMA), model
    )
    assert set(collect_sorted_rows(classified_df, "blocked", "verdict")) == {
        (0, ALLOW),
        (1, BLOCK),
    }
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_scoring_uses_same_hash_buckets_as_training(spark, model):
    classified_df = classify_urls(
        spark.createDataFrame(_generate_labelled_urls(3), LABELLED_URLS_SCHEMA), model
    )
    ngrams_df = classified_df.withColumn(
        "grams", hashed_ngrams(col("host"), col("path"), model.sizes)
    )
    hasher = HashingTF(
        inputCol="grams", outputCol="vector", numFeatures=len(model.weights)
    )
    log_odds = log(col("score") / (1 - col("score")))
    for actual, vector in (
        hasher.transform(ngrams_df).select(log_odds, "vector").collect()
    ):
        assert actual == pytest.approx(
            vector.toArray() @ model.weights + model.intercept
        )


def test_model_trained_on_single_class_predicts_that_class(spark):
    labelled_df = spark.createDataFrame([("https://a.test/", 1)], LABELLED_URLS_SCHEMA)
    classified_df = classify_urls(labelled_df, UrlModel.fit(labelled_df))
    assert collect_sorted_rows(classified_df, "score", "verdict") == [(1.0, BLOCK)]

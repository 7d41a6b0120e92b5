"""Test itemsets and association rules against hand-computed values and MLlib's FP-growth."""

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import explode, lit, sequence, sort_array

from atalaya.models import patterns
from atalaya.plans import associations, associations_sql
from atalaya.plans.inputs import read_file_incidents
from atalaya.sinks.tables import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def itemsets(spark):
    baskets = [(["a", "b"], 2), (["a"], 1), (["c"], 1)]
    baskets_df = spark.createDataFrame(baskets, "items array<string>, baskets long")
    return patterns.count_itemsets(baskets_df, 0.5)


def test_rule_support_confidence_and_lift(itemsets):
    assert collect_sorted_rows(patterns.association_rules(itemsets)) == [
        ("a", "b", 2, 0.5, pytest.approx(2 / 3), pytest.approx(4 / 3)),
        ("b", "a", 2, 0.5, 1.0, pytest.approx(4 / 3)),
    ]


def test_limit_keeps_top_ranked_rules_and_itemsets(itemsets):
    assert collect_sorted_rows(
        patterns.association_rules(itemsets, limit=1), "antecedent"
    ) == [("b",)]
    top_itemsets_df = patterns.frequent_itemsets(itemsets, sizes=(1, 2), limit=2)
    assert collect_sorted_rows(top_itemsets_df, "items") == [("a",), ("a | b",)]


def test_itemsets_match_fp_growth(spark, small_dir):
    baskets_df = patterns.count_baskets(read_file_incidents(spark, small_dir))
    transactions_df = baskets_df.select("items", explode(sequence(lit(1), "baskets")))
    expected_df = FPGrowth(minSupport=0.01).fit(transactions_df).freqItemsets
    actual = collect_sorted_rows(
        patterns.count_itemsets(baskets_df, 0.01), "items", "baskets"
    )
    assert actual == collect_sorted_rows(
        expected_df.select(sort_array("items"), "freq")
    )


def test_association_study_returns_rules_and_writes_itemsets(
    spark, awkward_dir, tmp_path
):
    assert associations.association_study(spark, awkward_dir, str(tmp_path)).count() > 0
    stored_df = read_table(spark, str(tmp_path), "itemsets")
    assert_matches_sql(stored_df, awkward_dir, associations_sql.FREQUENT_ITEMSETS)

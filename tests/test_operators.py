"""Tests for the general-purpose operators: joins, ranking, grouping and banding."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, explode, lit, repeat, sequence

from atalaya.functions.measures import band, clamp_round, meets_min_share
from atalaya.operators import joins
from atalaya.operators.grouping import dense_crosstab, group_by_each, quantile_cuts
from atalaya.operators.ranking import (
    add_row_numbers,
    paginate,
    add_exclusive_prefix_sum,
    top_k,
)
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 400, 10**6])
def test_lookup_join_result_is_independent_of_broadcast_threshold(
    spark, monkeypatch, how, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = (
        ["hot"] * 50
        + [None] * 20
        + ["unknown"] * 10
        + [f"rare {n}" for n in range(30)]
        + [""]
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((f"rare {n}", n) for n in range(0, 40, 2)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    lookup_df = spark.createDataFrame(lookup_rows, "key string, value int")
    matched_rows = [row for key in keys for row in lookup_rows if row[0] == key]
    unmatched_keys = [key for key in keys if key not in dict(lookup_rows)]
    expected = {
        "inner": matched_rows,
        "left": matched_rows + [(key, None) for key in unmatched_keys],
        "left_anti": [(key,) for key in unmatched_keys],
    }
    assert Counter(
        collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"], how))
    ) == Counter(expected[how])


def test_broadcast_check_uses_data_size_not_row_count(spark):
    small_df, large_df = (
        spark.range(100).select(repeat(lit("x"), size)) for size in (10, 10**6)
    )
    assert joins.check_broadcastable([small_df, large_df, large_df.limit(0)]) == [
        True,
        False,
        True,
    ]


def test_row_numbers_span_partitions_in_code_point_order_with_nulls_last(
    spark, many_partitions
):
    texts = sorted(
        [f"v{n}" for n in range(500)] + ["", "Z", "a", "Á", "\uff21", "\U0001f52a"]
    )
    texts.append(None)
    shuffled = [(text,) for text in random.Random(1).sample(texts, len(texts))]
    numbered_df = add_row_numbers(
        spark.createDataFrame(shuffled, "text string"), "id", ["text"], after=10
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == list(enumerate(texts, 11))


def test_prefix_sum_spans_partitions_within_each_group(spark, many_partitions):
    sizes = {"a": 300, "b": 2, None: 40}
    rows = [(group, n, n % 7) for group, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(rows, "g string, n int, value long")
    expected = [
        (group, n, prefix_sum)
        for group, size in sizes.items()
        for n, prefix_sum in zip(
            range(size), accumulate((n % 7 for n in range(size)), initial=0)
        )
    ]
    assert (
        collect_sorted_rows(
            add_exclusive_prefix_sum(df, "value", "before", ["n"], ["g"]).drop("value")
        )
        == expected
    )


def test_top_k_breaks_ties_by_key(spark):
    totals_df = spark.createDataFrame(
        [("c", 5), (None, 5), ("b", 5), ("a", 9)], "key string, n int"
    )
    assert collect_sorted_rows(top_k(totals_df, ["-n", "key"], 3)) == [
        (1, "a", 9),
        (2, "b", 5),
        (3, "c", 5),
    ]


def test_pagination_has_no_overlaps_or_gaps(spark):
    pages = [
        collect_sorted_rows(paginate(spark.range(7), ["-id"], page_number, 3))
        for page_number in range(4)
    ]
    assert [len(rows) for rows in pages] == [3, 3, 1, 0]
    assert sum(pages, []) == [(rank, 7 - rank, 7, 3) for rank in range(1, 8)]
    with pytest.raises(ValueError):
        paginate(spark.range(7), ["id"], -1)


def test_group_by_each_distinguishes_null_keys_from_ungrouped_columns(spark):
    df = spark.createDataFrame([("x", None), (None, None), ("x", 1)], "a string, b int")
    groups = group_by_each(
        df, {"a": ["a"], "again": ["a"], "b": ["b"]}, count("*").alias("n")
    )
    assert (
        collect_sorted_rows(groups["a"])
        == collect_sorted_rows(groups["again"])
        == [("x", 2), (None, 1)]
    )
    assert collect_sorted_rows(groups["b"]) == [(1, 1), (None, 2)]


def test_dense_crosstab_returns_exactly_the_requested_cells(spark):
    df = spark.createDataFrame(
        [("x", 1), ("x", 1), ("z", 2), (None, 1)], "a string, b long"
    )
    crosstab_df = dense_crosstab(
        df, {"a": ["x", "y"], "b": [1, 2]}, [count("*").alias("n")]
    )
    assert collect_sorted_rows(crosstab_df) == [
        ("x", 1, 2),
        ("x", 2, 0),
        ("y", 1, 0),
        ("y", 2, 0),
    ]


def test_quantile_cuts_are_exact_across_group_sizes(spark):
    sizes = range(1, 320)
    df = spark.range(1, 320).select(
        "id", explode(sequence(lit(1), "id")).alias("total")
    )
    expected = [(n, n, -(-33 * n // 100), -(-66 * n // 100)) for n in sizes]
    assert collect_sorted_rows(quantile_cuts(df, keys=["id"])) == expected


def test_band_upper_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(10,), (20,), (21,), (None,)], "v int")
    band_cols = [
        band(col("v"), [lit(10), lit(high)]).alias(str(high)) for high in (20, 10)
    ]
    assert collect_sorted_rows(df.select("v", *band_cols)) == [
        (10, "Bajo", "Bajo"),
        (20, "Medio", "Alto"),
        (21, "Alto", "Alto"),
        (None, None, None),
    ]


def test_forecasts_are_clamped_and_rounded_half_to_even(spark):
    df = spark.createDataFrame([(-3.2,), (2.5,), (3.5,), (None,)], "v double")
    assert collect_sorted_rows(df.select(clamp_round(col("v")))) == [
        (0,),
        (2,),
        (4,),
        (None,),
    ]


def test_min_share_threshold_is_inclusive_and_exact(spark):
    counts_df = spark.createDataFrame(
        [(7, 100), (7 * 10**15 - 1, 10**17)], "part long, whole long"
    )
    filtered_df = counts_df.filter(meets_min_share(col("part"), col("whole"), 0.07))
    assert collect_sorted_rows(filtered_df) == [(7, 100)]

"""Tests for diffing extracts. The records and malformed strings are synthetic."""

from collections import Counter
from itertools import product

from atalaya.operators.changes import diff_records
from atalaya.plans.inputs import read_file_incidents
from tests.compare import collect_sorted_rows


def test_distinct_records_do_not_collide_on_edge_case_strings(spark):
    values = [None, b"", b"a", b"A", b"a ", b"\x1f", b"a\x1f", b"\x1fa", "ñ".encode()]
    values += [b"\xc3", b"\xb1"]
    records = list(product(values, [1, None], values))
    old = Counter({record: i % 3 for i, record in enumerate(records)})
    new = Counter({record: i % 4 for i, record in enumerate(records)})

    def make_extract(record_counts: Counter):
        raw_df = spark.createDataFrame(
            list(record_counts.elements()), "a binary, n int, b binary"
        )
        return raw_df.selectExpr("string(a) AS a", "n", "string(b) AS b")

    changes_df = diff_records(
        make_extract(old), make_extract(new).select("b", "a", "n")
    )
    assert changes_df.columns == ["a", "n", "b", "old_copies", "new_copies", "change"]
    actual_df = changes_df.selectExpr(
        "binary(a)", "n", "binary(b)", "old_copies", "new_copies"
    )
    expected = [
        (*record, old[record], new[record])
        for record in records
        if old[record] != new[record]
    ]
    assert Counter(collect_sorted_rows(actual_df)) == Counter(expected)


def test_diff_handles_empty_extracts_and_no_string_columns(spark):
    assert collect_sorted_rows(diff_records(spark.range(0), spark.range(1))) == [
        (0, 0, 1, "added")
    ]
    assert collect_sorted_rows(diff_records(spark.range(0), spark.range(0))) == []


def _get_shuffle_write_bytes(df) -> int:
    """Execute the DataFrame and return the bytes written by its only shuffle."""
    df.toArrow()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleBytesWritten").value()


def test_diff_shuffles_less_than_grouping_by_all_columns(spark, medium_dir, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = read_file_incidents(spark, medium_dir)
    baseline_df = df.union(df).groupBy(*df.columns).count()
    assert _get_shuffle_write_bytes(
        diff_records(df, df)
    ) < 0.8 * _get_shuffle_write_bytes(baseline_df)

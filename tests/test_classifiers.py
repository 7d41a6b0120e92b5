"""Tests for classifiers on held-out reports, checking metrics against brute-force counts."""

import numpy as np
import pytest

from atalaya.models import class_scores
from atalaya.sinks.tables import read_table
from tests.compare import collect_sorted_rows
from tests.made_up import write_inputs

TRAIN_DAY, TEST_DAY = "2020-01-01", "2020-01-13"


def test_roc_auc_equals_fraction_of_correctly_ranked_pairs(spark, many_partitions):
    rng = np.random.default_rng(4)
    probabilities = rng.integers(0, 40, 300) / 40
    weights = rng.integers(1, 5, 300)
    is_positive = rng.random(300) < probabilities
    rows = [
        ("m", "a" if is_a else "b", int(weight), {"a": float(probability)})
        for is_a, weight, probability in zip(is_positive, weights, probabilities)
    ]
    schema = (
        "model string, label string, reports long, probabilities map<string, double>"
    )
    positive_scores, negative_scores = (
        np.repeat(probabilities[mask], weights[mask])
        for mask in (is_positive, ~is_positive)
    )
    expected_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    actual_df = class_scores.compute_roc_auc(
        spark.createDataFrame(rows, schema), ["a", "b", "c"]
    )
    assert collect_sorted_rows(actual_df) == [
        ("m", "a", pytest.approx(expected_auc)),
        ("m", "b", 0.5),
        ("m", "c", None),
    ]

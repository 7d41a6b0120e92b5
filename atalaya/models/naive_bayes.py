"""Categorical naive Bayes, which MLlib does not provide.

The model is a table of counts. It grows with feature cardinality, and some features are free text,
so it stays a DataFrame and rows are scored with joins. Null is treated as its own category.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    lit,
    log,
    map_from_arrays,
    posexplode,
    transform,
    try_divide,
    zip_with,
)

from atalaya.models.classification import (
    FEATURES,
    MAX_CLASSES,
    ValueCounts,
    class_names,
    with_winner,
)
from atalaya.operators.joins import Lookup, join_lookups, build_lookups


class NaiveBayes:
    """Classifier that scores each class as its prior times the likelihood of each feature value.

    The likelihood is the fraction of the class's reports that have the value, with additive
    smoothing: ``smoothing`` is added to the count of every feature value seen in training.
    """

    def __init__(self, counts: ValueCounts, smoothing: float = 1.0):
        self.smoothing = smoothing
        self.classes = counts.classes
        self._counts = counts.table
        self._distinct_values = counts.distinct_values
        self._class_sizes = counts.class_sizes

    @classmethod
    def fit(
        cls,
        profiles: DataFrame,
        features: Sequence[str] = FEATURES,
        smoothing: float = 1.0,
        max_classes: int = MAX_CLASSES,
    ) -> "NaiveBayes":
        """Fit the model on the output of ``count_profiles``."""
        return cls(ValueCounts.of_profiles(profiles, features, max_classes), smoothing)

    @classmethod
    def from_table(
        cls,
        counts_df: DataFrame,
        smoothing: float = 1.0,
        max_classes: int = MAX_CLASSES,
    ) -> "NaiveBayes":
        """Rebuild the model from the saved output of ``count_values`` or ``table``."""
        return cls(
            ValueCounts(counts_df, class_names(counts_df, max_classes)), smoothing
        )

    def table(self) -> DataFrame:
        """Return ``reports``, ``likelihood`` and ``prior`` for every class and observed value."""
        features = lit(list(self._distinct_values)).cast("array<string>")
        cardinalities = lit(list(self._distinct_values.values())).cast("array<long>")
        n_values = map_from_arrays(features, cardinalities)[col("feature")]
        class_size = get(lit(self._class_sizes).cast("array<long>"), "place")
        likelihood = (col("reports") + self.smoothing) / (
            class_size + self.smoothing * n_values
        )
        return self._counts.select(
            "*", posexplode("by_class").alias("place", "reports")
        ).select(
            get(lit(self.classes).cast("array<string>"), "place").alias("label"),
            "feature",
            "feature_value",
            "reports",
            likelihood.alias("likelihood"),
            try_divide(class_size, lit(sum(self._class_sizes))).alias("prior"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class, its ``probability`` and a map of class ``probabilities``."""
        # Subtract the maximum log score before exponentiating to avoid underflow.
        exp_scores = transform(
            "_scores", lambda score: exp(score - array_max("_scores"))
        )
        normalizer = aggregate("_odds", lit(0.0), lambda acc, x: acc + x)
        denominators = array_repeat(normalizer, len(self.classes))
        scored = (
            join_lookups(df, self._evidence, "left")
            .withColumn("_scores", self._log_scores())
            .withColumn("_odds", exp_scores)
            .withColumn(
                "_chances", zip_with("_odds", denominators, lambda x, total: x / total)
            )
        )
        return with_winner(scored, self.classes, df.columns)

    @cached_property
    def _evidence(self) -> list[Lookup]:
        """One lookup per feature, mapping each value to its smoothed log counts in class order."""
        log_counts = transform("by_class", lambda count: log(count + self.smoothing))
        tables = []
        for feature in self._distinct_values:
            columns = col("feature_value").alias(feature), log_counts.alias(
                f"_log_{feature}"
            )
            feature_counts = self._counts.filter(col("feature") == feature)
            tables.append((feature_counts.select(*columns), [feature]))
        return build_lookups(tables)

    def _log_scores(self) -> Column:
        """Return an array of log scores in class order.

        Array functions keep the query plan small regardless of the number of classes.
        """

        def base_log_score(size: int) -> float:
            denominators = (
                size + self.smoothing * n for n in self._distinct_values.values()
            )
            return math.log(size / sum(self._class_sizes)) - sum(
                map(math.log, denominators)
            )

        scores = lit(list(map(base_log_score, self._class_sizes))).cast("array<double>")
        unseen_log_counts = array_repeat(
            lit(math.log(self.smoothing)), len(self.classes)
        )
        for feature in self._distinct_values:
            log_counts = coalesce(f"_log_{feature}", unseen_log_counts)
            scores = zip_with(scores, log_counts, lambda acc, x: acc + x)
        return scores

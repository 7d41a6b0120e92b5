"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from atalaya.llm.columns import temp_column_name
from atalaya.llm.toxicity_features import extract_dense_features, learn_lexicon
from atalaya.runtime import releasing_intermediates, stage

# One in this many examples is held out from tree training and used for calibration.
_CALIBRATION_SHARE = 5
_EXAMPLES_PER_TASK = 50_000


def _sample_examples(
    docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by id hash and deduplicate them by text."""
    valid_labels = (
        labels.select(doc_id, col(label).cast("int") != 0).toDF("id", "toxic").dropna()
    )
    texts = (
        docs.select(doc_id, col(text).cast("string"))
        .toDF("id", "text")
        .fillna("", "text")
    )
    matched_labels = valid_labels.join(texts.select("id"), "id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("id"), desc("toxic")).limit(limit)
    labelled_df = texts.join(broadcast(sampled_labels), "id")
    return labelled_df.groupBy("text").agg(F.max("toxic").cast("int").alias("label"))


def _build_training_features(examples: DataFrame, lexicon: pa.Table) -> DataFrame:
    """Build leave-one-out features, excluding each example's own contribution to the lexicon."""

    def build_for_label(label: int, weights: str) -> DataFrame:
        features = extract_dense_features(col("text"), lexicon, weights)
        class_examples = examples.filter(col("label") == label)
        return class_examples.select(
            xxhash64("text").alias("hash"), "label", features.alias("values")
        )

    return build_for_label(0, "without_clean").union(
        build_for_label(1, "without_toxic")
    )


def _with_tree_score(
    df: DataFrame, trees: GBTClassificationModel, feature_array: Column, output: str
) -> DataFrame:
    features_name = temp_column_name(df, "features")
    column_params = {
        trees.featuresCol: features_name,
        trees.probabilityCol: output,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    scored_df = trees.transform(
        df.withColumn(features_name, array_to_vector(feature_array)), column_params
    )
    return scored_df.withColumn(output, vector_to_array(col(output))[1]).drop(
        features_name
    )


def _calibrate(
    trees: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    scored_df = _with_tree_score(holdout_df, trees, col("values"), "raw").select(
        "raw", "label"
    )
    # Add (0, 0) and (1, 1) so the curve is defined even with few or no holdout examples.
    endpoints = holdout_df.sparkSession.range(2, numPartitions=1).select("id", "id")
    return IsotonicRegression(featuresCol="raw").fit(scored_df.union(endpoints))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated GBT classifier, falling back to ``base_rate`` if none could be fit."""

    base_rate: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_examples: int = 30_000,
        max_terms: int = 50_000,
        trees: int = 25,
        depth: int = 3,
    ) -> "ToxicityModel":
        """Train on the documents that ``labels`` marks as toxic (nonzero) or clean (0).

        At most ``max_examples`` labelled documents are used, and the lexicon keeps its top
        ``max_terms`` entries. Null ids and labels are skipped. Duplicate texts are merged into one
        example, which is toxic if any of them is. If the training split lacks either class, the
        model predicts the fraction of toxic examples for every text, or 0 if there are no examples.
        """
        with releasing_intermediates(docs.sparkSession):
            examples = stage(
                _sample_examples(docs, labels, doc_id, text, label, max_examples)
            )
            is_holdout = pmod("hash", lit(_CALIBRATION_SHARE)) == 0
            num_examples, num_toxic, num_train_classes = (
                examples.withColumn("hash", xxhash64("text"))
                .agg(
                    count("*"),
                    count_if(col("label") == 1),
                    size(collect_set(when(~is_holdout, col("label")))),
                )
                .first()
            )
            if num_train_classes < 2:
                return cls(num_toxic / max(num_examples, 1))
            lexicon = learn_lexicon(
                examples, num_toxic, num_examples - num_toxic, max_terms
            )
            features_df = stage(_build_training_features(examples, lexicon))
            # Coalesce because boosting runs many short jobs, each with per-partition overhead.
            features_df = features_df.coalesce(
                math.ceil(num_examples / _EXAMPLES_PER_TASK)
            ).sortWithinPartitions("hash")
            # The features are correlated; subsampling them per split makes the trees use them all.
            classifier = GBTClassifier(
                maxIter=trees,
                maxDepth=depth,
                stepSize=0.3,
                maxBins=128,
                featureSubsetStrategy="onethird",
                seed=42,
            )
            train_df = features_df.filter(~is_holdout).withColumn(
                "features", array_to_vector("values")
            )
            gbt_model = classifier.fit(train_df)
            calibration = _calibrate(gbt_model, features_df.filter(is_holdout))
        return cls(num_toxic / num_examples, lexicon, gbt_model, calibration)

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add a column with the probability that each full text is toxic.

        The score depends only on the text, so duplicate rows get identical scores. Null text is
        treated as empty.
        """
        if self.trees is None:
            return docs.withColumn(output, lit(self.base_rate))
        raw_name = temp_column_name(docs, "raw")
        calibrated_name = temp_column_name(docs, "calibrated")
        scored_df = _with_tree_score(
            docs, self.trees, extract_dense_features(col(text), self.lexicon), raw_name
        )
        calibrator = self.calibration
        scored_df = calibrator.transform(
            scored_df,
            {
                calibrator.featuresCol: raw_name,
                calibrator.predictionCol: calibrated_name,
            },
        )
        return scored_df.withColumn(output, col(calibrated_name)).drop(
            raw_name, calibrated_name
        )

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, unchanged."""
        score_name = temp_column_name(docs, "score")
        return (
            self.score(docs, text, score_name)
            .filter(col(score_name) < threshold)
            .drop(score_name)
        )

"""URL filtering with allow/block rules and a logistic regression fallback.

Classification is a single projection of built-in Spark functions, with no shuffle or Python UDFs.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from atalaya.llm.columns import array_literal
from atalaya.runtime import releasing_intermediates, stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 50_000


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lowercased."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct, preferring block rules on ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_structs = [
        struct(*map(lit, (rule.name, *astuple(rule)))) for rule in sorted_rules
    ]
    rule_array = array(*rule_structs).cast(
        "array<struct<name:string,verdict:string,host:string,path:string>>"
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return get(F.filter(rule_array, matches_url), 0)


def hashed_ngrams(host: Column, path: Column, sizes: Sequence[int]) -> Column:
    """Hash the distinct character n-grams of the host and path, including boundary markers."""

    def hash_part(part: Column, name: str, size: int) -> Column:
        padded = concat(lit("^"), lower(part), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return transform(ngrams, lambda ngram: F.hash(lit(name), ngram))

    parts = {"host": host, "path": path}
    return array_distinct(
        concat(
            *(
                hash_part(part, name, size)
                for name, part in parts.items()
                for size in sizes
            )
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """A model of the log odds of blocking, with an intercept and one weight per n-gram bucket."""

    sizes: Sequence[int]
    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        url_col: str = "url",
        label_col: str = "blocked",
        sizes: Sequence[int] = (3, 4, 5),
        num_buckets: int = 1 << 15,
        reg_param: float = 0.001,
    ) -> "UrlModel":
        """Fit an L2-regularized logistic regression on all labelled URLs, including duplicates.

        Rows with a null URL or label are skipped. If only one class is present, the model always
        predicts it. If there are no examples, the model blocks nothing.
        """
        valid_rows = (
            labelled_urls.select(url_col, col(label_col).cast("boolean"))
            .toDF("url", "blocked")
            .dropna()
        )
        ngrams = hashed_ngrams(
            extract_host(col("url")), extract_path(col("url")), sizes
        )
        with releasing_intermediates(labelled_urls.sparkSession):
            label = col("blocked").cast("int").alias("label")
            examples = stage(valid_rows.select(ngrams.alias("grams"), label))
            num_examples, num_blocked = examples.agg(
                count("*"), count_if(col("label") == 1)
            ).first()
            if num_blocked in (0, num_examples):
                return cls(sizes, math.inf if num_blocked else -math.inf, [0.0])
            hasher = HashingTF(
                inputCol="grams", outputCol="features", numFeatures=num_buckets
            )
            features = hasher.transform(
                examples.coalesce(math.ceil(num_examples / _EXAMPLES_PER_TASK))
            )
            estimator = LogisticRegression(
                regParam=reg_param, standardization=False, maxIter=50
            )
            model = estimator.fit(features)
        return cls(sizes, model.intercept, model.coefficients.toArray().tolist())

    def probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = array_literal(self.weights, "double")

        def add_weight(acc: Column, ngram: Column) -> Column:
            # Match the bucket that HashingTF assigns to an integer term.
            return acc + get(weights, pmod(F.hash(ngram), lit(len(self.weights))))

        ngrams = hashed_ngrams(host, path, self.sizes)
        return 1 / (1 + exp(-aggregate(ngrams, lit(self.intercept), add_weight)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (or null), ``score`` and ``verdict`` columns.

    The longest matching rule sets the verdict. If none matches, URLs scoring at or above the
    threshold are blocked. A URL that is null or lacks ``://`` is classified with an empty host and
    path. Duplicate rows get identical results.
    """
    url = col(url_col).cast("string")
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    host, path = col("host"), col("path")
    scored = parsed.withColumns(
        {
            "rule": _longest_matching_rule(host, path, rules),
            "score": model.probability(host, path),
        }
    )
    model_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "rule": col("rule.name"),
            "verdict": coalesce(col("rule.verdict"), model_verdict),
        }
    )

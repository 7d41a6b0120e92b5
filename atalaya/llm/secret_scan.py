"""Detect credentials and classify them as leaks or examples by how many owners share each value.

A tutorial key appears in the repositories of many unrelated owners, whereas a leaked key appears
only in those of its owner. This module uses only built-in Spark functions, and findings never
contain plaintext secrets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from atalaya.llm.columns import add_lookup_columns, temp_column_name
from atalaya.operators.joins import USES, lookup_join
from atalaya.runtime import stage, stage_result

EXAMPLE = "example"
LIVE = "live"
UNCLEAR = "unclear"


@dataclass(frozen=True)
class Detector:
    """A Java regex for one kind of secret. Matches are leftmost and non-overlapping.

    ``group`` is the capture group containing the secret and must end the match. Secrets shorter
    than ``min_length`` are dropped. A ``tentative`` pattern is prone to false positives, so its
    matches are reported only when they are classified as live across the corpus.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector(
        "token",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]+",
        tentative=True,
    ),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 7


def _row_key(doc_id: str, text: str) -> Column:
    """Build a join key from the id and text hash to distinguish rows with null or duplicate ids."""
    return struct(col(doc_id).alias("id"), xxhash64(text).alias("text_hash"))


def _extract_matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Extract matches, with character and byte end offsets relative to the previous match's end."""
    pattern = lit(detector.pattern)
    segments = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def build_match(segment: Column, position: Column) -> Column:
        return struct(
            lit(detector_index).alias("detector"),
            position.alias("place"),
            (length(segment["gap"]) + length(segment["match"])).alias("characters"),
            (octet_length(segment["gap"]) + octet_length(segment["match"])).alias(
                "bytes"
            ),
            length(segment["match"]).alias("match_length"),
            when(
                length(segment["value"]) >= detector.min_length, segment["value"]
            ).alias("value"),
        )

    return when(
        text.rlike(detector.pattern), transform(segments, build_match)
    ).otherwise(array())


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        has_enough_distinct_chars
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match that meets ``min_length``, with its offsets and secret hash."""
    matches = [
        _extract_matches(col("text"), detector, i)
        for i, detector in enumerate(detectors)
    ]
    exploded = docs.select("row", "repository", "owner", inline(concat(*matches)))
    window_spec = Window.partitionBy("row", "repository", "owner", "detector").orderBy(
        "place"
    )
    deduplicated = exploded.repartition("row").distinct()
    with_offsets = deduplicated.withColumns(
        {
            "end": F.sum("characters").over(window_spec),
            "byte_end": F.sum("bytes").over(window_spec),
        }
    )
    value = col("value")
    return with_offsets.filter(value.isNotNull()).select(
        "row",
        "repository",
        "owner",
        "detector",
        (col("end") - col("match_length")).alias("match_start"),
        (col("end") - length(value)).alias("start"),
        "end",
        (col("byte_end") - octet_length(value)).alias("byte_start"),
        "byte_end",
        sha2(value, 256).alias("secret_sha256"),
        _looks_random(value).alias("looks_random"),
    )


def _add_ownership_counts(candidates: DataFrame) -> DataFrame:
    """Add repository and owner counts for each secret.

    Only secrets found in multiple repositories are looked up; the rest default to 1.
    """
    by_repository = candidates.groupBy("secret_sha256", "owner", "repository").count()
    by_owner = by_repository.groupBy("secret_sha256", "owner").agg(
        count("*").alias("repositories"), F.sum("count").alias(USES)
    )
    by_secret = by_owner.groupBy("secret_sha256").agg(
        F.sum("repositories").alias("repositories"),
        count("*").alias("owners"),
        F.sum(USES).alias(USES),
    )
    shared_secrets = stage(by_secret.filter(col("repositories") > 1))
    joined = lookup_join(candidates, shared_secrets, ["secret_sha256"], "left")
    return joined.fillna(1, ["repositories", "owners"])


def _redact_text(text: Column, findings: Column, replacement: str) -> Column:
    """Replace each contiguous span covered by findings with ``replacement``."""

    def bind_once(value: Column, func) -> Column:
        # Bind the value to a lambda variable, since Spark re-evaluates an outer expression used
        # inside a lambda for every element.
        return transform(array(value), func)[0]

    def join_gaps(inputs: Column) -> Column:
        # With starts and ends sorted independently, a gap between findings exists exactly where
        # the n-th end precedes the (n+1)-th start.
        def extract_gap(prev_end: Column, next_start: Column) -> Column:
            gap_bytes = substring(inputs["bytes"], prev_end + 1, next_start - prev_end)
            return when(
                (next_start > prev_end) | (prev_end == 0), gap_bytes.cast("string")
            )

        return array_join(
            zip_with(inputs["ends"], inputs["starts"], extract_gap), replacement
        )

    ends = array_prepend(sort_array(findings["byte_end"]), 0)
    starts = array_append(sort_array(findings["byte_start"]), octet_length(text) + 1)
    fields = (
        text.cast("binary").alias("bytes"),
        ends.alias("ends"),
        starts.alias("starts"),
    )
    return when(size(findings) > 0, bind_once(struct(*fields), join_gaps)).otherwise(
        text
    )


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner with configurable detectors, ownership columns and verdict thresholds.

    A secret is an ``example`` if it appears across at least ``example_owners`` owners and
    ``example_repositories`` repositories. It is ``live`` if it has a single owner and looks random,
    and ``unclear`` otherwise. By default, each document is treated as a repository owned by its
    source. Null counts as one distinct owner or repository, and duplicate rows are counted once.
    """

    detectors: Sequence[Detector] = DETECTORS
    doc_id: str = "doc_id"
    text: str = "text"
    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5

    def scan(self, docs: DataFrame, output: str = "findings") -> DataFrame:
        """Scan each full text and add an array of findings, sorted by ``match_start`` and detector.

        Each finding contains its ``kind``, the secret's ``start`` and exclusive ``end`` in code
        points, the same offsets in UTF-8 bytes, ``secret_sha256``, the ``repositories`` and
        ``owners`` counts, and the ``verdict``. ``match_start`` is the code point offset of the full
        match, such as the variable name in a password assignment. Null and empty texts have no
        findings. Duplicate rows get identical findings.
        """
        findings = stage_result(docs.sparkSession, lambda: self._findings_by_row(docs))
        join_key = _row_key(self.doc_id, self.text)
        return add_lookup_columns(
            docs,
            join_key,
            findings,
            lambda match: {output: coalesce(match["findings"], array())},
        )

    def redact(self, docs: DataFrame, replacement: str = "<SECRET>") -> DataFrame:
        """Replace non-example findings with ``replacement``, merging adjacent or overlapping spans.

        All rows are kept and the surrounding text is unchanged. Null texts remain null.
        """
        findings_col = temp_column_name(docs, "findings")
        leaks = F.filter(findings_col, lambda finding: finding["verdict"] != EXAMPLE)
        redacted = _redact_text(col(self.text), leaks, replacement)
        return (
            self.scan(docs, findings_col)
            .withColumn(self.text, redacted)
            .drop(findings_col)
        )

    def _verdict(self) -> Column:
        owners = col("owners")
        repositories = col("repositories")
        is_example = (owners >= self.example_owners) & (
            repositories >= self.example_repositories
        )
        is_live = (owners == 1) & col("looks_random")
        return when(is_example, EXAMPLE).when(is_live, LIVE).otherwise(UNCLEAR)

    def _findings_by_row(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            _row_key(self.doc_id, self.text).alias("row"),
            col(self.repository).alias("repository"),
            col(self.owner).cast("string").alias("owner"),
            col(self.text).cast("string").alias("text"),
        )
        candidates = _add_ownership_counts(
            stage(_find_candidates(texts, self.detectors))
        )
        trusted_indices = [
            i for i, detector in enumerate(self.detectors) if not detector.tentative
        ]
        reported = candidates.withColumn("verdict", self._verdict()).filter(
            col("detector").isin(trusted_indices) | (col("verdict") == LIVE)
        )
        kind = lit([detector.kind for detector in self.detectors])[col("detector")]
        finding = struct(
            kind.alias("kind"),
            *("start", "end", "byte_start", "byte_end"),
            *("secret_sha256", "repositories", "owners", "verdict", "match_start"),
        )
        sortable_finding = struct("match_start", "detector", finding.alias("it"))
        sorted_findings = sort_array(collect_set(sortable_finding))
        return reported.groupBy("row").agg(sorted_findings["it"].alias("findings"))

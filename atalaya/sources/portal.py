"""Paginated downloads from the open-data portal, which either complete or report the failed offset.

A pull fetches one slice of the data. It starts at offset 0, advances by the number of records
received, and completes at the first empty or partial page.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    replace,
    sequence,
    when,
)

from atalaya.functions.measures import sum_or_zero
from atalaya.operators.joins import lookup_join
from atalaya.runtime import checkpoint, new_intermediate_folder, stage
from atalaya.schemas import API_PAGES, REPORT_COLUMNS
from atalaya.sources.fetcher import Fetcher
from atalaya.sources.json_pages import (
    PAGE_KEY,
    validate_responses,
    latest_pages,
    page_records,
)


class IncompleteDownloadError(RuntimeError):
    """A pull failed before reaching its last page."""


class PageSource(Protocol):
    """A source of page responses for a download."""

    def checked_responses(self, spark: SparkSession) -> DataFrame:
        """Return all responses after ``validate_responses``, materialized so rereading is safe."""


@dataclass(frozen=True)
class RecordedPages:
    """Pages replayed from the response log of an earlier download."""

    responses: DataFrame

    def checked_responses(self, spark: SparkSession) -> DataFrame:
        return stage(validate_responses(self.responses))


@dataclass(frozen=True)
class HttpPages:
    """Pages fetched over HTTP by the executors.

    ``urls`` maps each pull to a URL template with ``{offset}`` and ``{limit}`` placeholders, which
    should request a stable sort order. A pull's length is unknown, so its pages are requested in
    batches of ``pages_per_wave``, by at most ``connections`` concurrent tasks.
    """

    urls: Mapping[int, str]
    page_size: int = 1000
    pages_per_wave: int = 64
    connections: int = 16
    fetcher: Fetcher = Fetcher()

    def __post_init__(self):
        if not all("{offset}" in url for url in self.urls.values()):
            raise ValueError(
                "An address without {offset} would give the same page for ever"
            )

    def checked_responses(self, spark: SparkSession) -> DataFrame:
        log_dir = new_intermediate_folder(spark, "responses")
        pulls = spark.createDataFrame(
            list(self.urls.items()), "pull_id long, url string"
        )
        active_pulls = pulls.withColumn("resume_at", lit(0).cast("long"))
        for batch_id in count():
            # Write each batch immediately so losing an executor does not trigger a refetch.
            validated_df = validate_responses(self._fetch_wave(active_pulls, batch_id))
            validated_df.write.parquet(f"{log_dir}/{batch_id}")
            reader = spark.read.schema(validated_df.schema)
            resume_offsets = self._resume_points(
                reader.parquet(f"{log_dir}/{batch_id}")
            )
            active_pulls = checkpoint(pulls.join(resume_offsets, "pull_id"))
            if active_pulls.isEmpty():
                return reader.parquet(log_dir, recursiveFileLookup=True)

    def _fetch_wave(self, active_pulls: DataFrame, batch_id: int) -> DataFrame:
        slots = explode(sequence(lit(0), lit(self.pages_per_wave - 1))).alias("slot")
        pull_position = array_position(
            lit(list(self.urls)).cast("array<long>"), col("pull_id")
        )
        base_response_id = (
            batch_id * len(self.urls) + pull_position
        ) * self.pages_per_wave
        offset = col("resume_at") + col("slot") * self.page_size
        url_with_limit = replace("url", lit("{limit}"), lit(str(self.page_size)))
        requests = active_pulls.select("*", slots).select(
            (base_response_id + col("slot")).alias("response_id"),
            "pull_id",
            offset.alias("page_offset"),
            lit(self.page_size).alias("page_size"),
            replace(url_with_limit, lit("{offset}"), offset.cast("string")).alias(
                "address"
            ),
        )
        repartitioned_df = requests.repartition(self.connections, "response_id")
        return repartitioned_df.mapInArrow(self.fetcher.answer_all, API_PAGES)

    def _resume_points(self, batch_df: DataFrame) -> DataFrame:
        """Return each pull's resume offset: after its first page not exactly full, else its last."""
        irregular_offset = when(
            ~col("record_count").eqNullSafe(self.page_size), col("page_offset")
        )
        resume_at = when(
            F.count(irregular_offset) == 0, F.max(_next_offset())
        ).otherwise(min_by(_next_offset(), irregular_offset))
        return batch_df.groupBy("pull_id").agg(resume_at.alias("resume_at")).dropna()


@dataclass(frozen=True)
class DownloadResult:
    """The per-pull summary and the records of a download.

    ``pulls`` has each pull's ``status`` (``complete`` or ``failed``), its ``pages`` and ``records``
    counts, and its ``failed_offset``. ``records`` holds the records of complete pulls only.
    """

    pulls: DataFrame
    records: DataFrame

    @property
    def failed_pulls(self) -> DataFrame:
        """The failed pulls, each with the offset of its missing page."""
        return self.pulls.filter(col("status") == "failed").select(
            "pull_id", "failed_offset"
        )


def _next_offset() -> Column:
    """Return the next page's offset, or null if this page is invalid or the last of its pull."""
    record_count = col("record_count")
    return when(
        (record_count > 0) & (record_count >= col("page_size")),
        col("page_offset") + record_count,
    )


def find_reachable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages reachable by following each pull's offsets from 0.

    Pages may be skewed towards one pull, so pulls are not traversed within a single task. Pointer
    jumping doubles the step size in each iteration, so n pages take about log2(n) iterations.
    """
    initial_state = {"ahead": _next_offset(), "reached": col("page_offset") == 0}
    state_df = stage(pages.withColumns(initial_state))
    while not (
        frontier_df := state_df.filter("reached AND ahead IS NOT NULL")
    ).isEmpty():
        jump_targets = frontier_df.selectExpr(
            "pull_id", "ahead AS page_offset", "true AS landed"
        )
        next_pointers = state_df.selectExpr(
            "pull_id", "page_offset AS ahead", "ahead AS further"
        )
        joined_df = state_df.join(jump_targets, list(PAGE_KEY), "left")
        state_df = stage(
            joined_df.join(next_pointers, ["pull_id", "ahead"], "left").select(
                *pages.columns,
                col("further").alias("ahead"),
                coalesce("landed", "reached").alias("reached"),
            )
        )
    return state_df.filter("reached").select(*pages.columns)


def download(spark: SparkSession, source: PageSource) -> DownloadResult:
    """Paginate each pull of a source to its end, or to the first offset without a valid page."""
    validated_df = source.checked_responses(spark)
    reachable_pages = find_reachable_pages(latest_pages(validated_df).drop("records"))
    flagged_pages = reachable_pages.withColumn("is_last", _next_offset().isNull())
    is_complete = count_if("is_last") > 0
    pulls = checkpoint(
        flagged_pages.unionByName(
            validated_df.select("pull_id"), allowMissingColumns=True
        )
        .groupBy("pull_id")
        .agg(
            when(is_complete, "complete").otherwise("failed").alias("status"),
            F.count("page_offset").alias("pages"),
            sum_or_zero("record_count").alias("records"),
            when(~is_complete, sum_or_zero("record_count")).alias("failed_offset"),
        )
    )
    failed_pull_ids = pulls.filter(col("status") == "failed").select("pull_id")
    accepted_response_ids = lookup_join(
        reachable_pages, failed_pull_ids, ["pull_id"], "left_anti"
    ).select("response_id")
    return DownloadResult(
        pulls,
        page_records(
            validated_df.join(accepted_response_ids, "response_id", "left_semi")
        ),
    )


def scan_api(spark: SparkSession, url: str, **options) -> DataFrame:
    """Download one pull over HTTP as string columns. ``options`` are passed to ``HttpPages``."""
    result = download(spark, HttpPages({0: url}, **options))
    failed_offset = result.pulls.first()["failed_offset"]
    if failed_offset is not None:
        raise IncompleteDownloadError(
            f"The portal gave no usable page at offset {failed_offset}"
        )
    return result.records.select(*REPORT_COLUMNS)

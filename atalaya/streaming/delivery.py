"""Exactly-once streaming utilities: deduplication, query execution and idempotent table writes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from atalaya.runtime import create_empty_df, releasing_intermediates
from atalaya.sinks.table_set import Transaction, TableSet

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Every state partition is checkpointed after each batch, so use few partitions for small state.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}
# Keep state that grows with the input on disk (RocksDB) rather than on the heap.
LARGE_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Emit each distinct message once, in the micro-batch it first arrives in. Use in update mode.

    A streaming ``dropDuplicates`` shuffles all duplicates of a message to one task, whereas an
    aggregation combines them map-side. ``current_timestamp`` is constant within a micro-batch, so
    a message is new if and only if its first-seen and last-seen timestamps are equal. State never
    expires because duplicates can arrive arbitrarily late.
    """
    df = messages_df.withColumn("_seen", current_timestamp())
    seen_df = df.groupBy(*messages_df.columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_new")
    )
    return seen_df.filter("_new").drop("_new")


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None = None,
    default_conf: Mapping[str, str] | None = None,
) -> None:
    """Process all available input or, given a trigger interval like ``1 minute``, run until stopped.

    The checkpoint is stored in ``output_dir``, so a later run resumes where this one ended.
    ``default_conf`` applies only to this query and does not override existing session settings.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    unset_keys = [
        key for key in default_conf or {} if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, default_conf[key])
    try:
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/_progress"
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamedTable:
    """A stored table maintained by a streaming query.

    ``apply`` writes each micro-batch's changes to a transaction, which is committed with the batch
    ID. Spark may replay the last batch after a restart; the stored ID prevents applying it twice.
    """

    name: str
    stream: DataFrame
    mode: str
    apply: Callable[[Transaction, DataFrame], None]
    defaults: Mapping[str, str] | None = None

    def maintain(
        self, tables: TableSet, trigger_interval: str | None = None
    ) -> DataFrame:
        """Run the query with ``run_stream`` and return the resulting table."""
        spark = tables.spark
        writer = self.stream.writeStream.outputMode(self.mode)
        batch_writer = writer.foreachBatch(partial(self._commit_batch, tables))
        run_stream(spark, batch_writer, tables.folder, trigger_interval, self.defaults)
        txn = tables.draft()
        if self.name not in txn:
            self.apply(txn, create_empty_df(spark, self.stream.schema))
            tables.commit(txn)
        return txn.read(self.name)

    def _commit_batch(
        self, tables: TableSet, batch_df: DataFrame, batch_id: int
    ) -> None:
        batch_df.persist()
        try:
            # Even a replayed batch must be fully evaluated, or its state would not be saved.
            batch_df.count()
            txn = tables.draft()
            last_batch_id = txn.notes.get("batch_id", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The progress in {tables.folder} is older than its tables"
                )
            if batch_id > last_batch_id:
                with releasing_intermediates(tables.spark):
                    self.apply(txn, batch_df)
                tables.commit(txn, batch_id=batch_id)
        finally:
            batch_df.unpersist()

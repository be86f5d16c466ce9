"""Shared helpers for running incremental jobs in micro-batches over all available input."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfproof.operators.reuse import materialize
from shelfproof.storage import Folder, tidy_up_after

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# Keys never expire, so keep state on disk in RocksDB rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available(
    stream: DataFrame,
    output: Folder,
    handler: BatchHandler,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call `handler(prepare(df), batch_id)` for each micro-batch of available input, then stop.

    The prepared batch is materialized and read back in the caller's session, so it can be reused
    and benefits from adaptive query execution, which Spark disables inside a stateful stream.
    After a failure the last batch is replayed with the same id, so `handler` must be idempotent.
    """
    spark = stream.sparkSession
    run_foreach_batch(
        stream,
        output,
        lambda df, batch_id: handler(materialize(prepare(df), spark), batch_id),
    )


def run_foreach_batch(stream: DataFrame, output: Folder, handler: BatchHandler) -> None:
    """Like `process_available`, but skip materialization for a `handler` that reads its batch once."""

    @tidy_up_after()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, batch_id)
        logger.info("Finished batch %d of %s", batch_id, output)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", (output / "checkpoint").path)
        .trigger(availableNow=True)
    )
    with _with_default_settings(stream.sparkSession, _STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

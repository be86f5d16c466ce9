"""Materialize intermediate results so they are computed once and stay consistent across steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shelfproof.session import SHUFFLE_PARTITIONS
from shelfproof.storage import create_work_folder

MAX_BROADCAST_ROWS = 10_000


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `frame` to Parquet in the shared working folder and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, supports column pruning and
    gives the planner accurate size statistics. Pass `spark` to read it back in a different session.
    """
    spark = spark or frame.sparkSession
    path = (create_work_folder(spark, "step") / "rows").path
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_or_materialize(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prepare `frame` for a join: broadcast it if it has at most `max_rows`, else materialize it.

    In both cases it is computed only once.
    """
    with _cached(frame):
        arrow_table = frame.limit(max_rows + 1).toArrow()
        if arrow_table.num_rows > max_rows:
            return materialize(frame)
    fields = [
        StructField(field.name, field.dataType, nullable=values.null_count > 0)
        for field, values in zip(frame.schema, arrow_table.columns)
    ]
    return broadcast(
        frame.sparkSession.createDataFrame(arrow_table, StructType(fields))
    )


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    Streams and inputs that already have enough partitions are returned unchanged.
    """
    if frame.isStreaming:
        return frame
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if 2 * frame.rdd.getNumPartitions() > num_cores
        else frame.repartition(num_cores)
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster: shuffle partitions, at least one per core."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), num_cores)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with a size known to the planner."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def _cached(frame: DataFrame) -> Iterator[None]:
    """Cache `frame` for the duration of the block, unless it is already cached."""
    if frame.is_cached:
        yield
        return
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()

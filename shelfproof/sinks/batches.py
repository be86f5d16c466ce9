"""A Parquet table that a stream appends to exactly once per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfproof.storage import Folder

_BATCH_COLUMN = "batch_id"
_BATCH_PREFIX = f"{_BATCH_COLUMN}="


class BatchTable:
    """A table partitioned by micro-batch, which any Parquet reader can open.

    Spark replays the last batch after a failure. Partition writes are atomic and idempotent, so
    one batch can be written to several tables without losing or duplicating rows.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        # Cached on write so that later reads skip the schema inference job.
        self._schema: StructType | None = None

    def batch_ids(self) -> list[int]:
        return self.folder.numbers(_BATCH_PREFIX)

    def last_batch_id(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return max(self.batch_ids(), default=-1)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch, unless an earlier attempt already committed it."""
        if not self._partition(batch_id).exists():
            with self.folder.draft() as draft:
                df.write.parquet(draft.path)
                draft.rename(self._partition(batch_id))
            self._schema = df.schema

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._scan().drop(_BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.folder.spark.read.load(
            self._partition(batch_id).path, "parquet", self._schema
        )

    def read_between(self, first_id: int, last_id: int) -> DataFrame | None:
        """Read batches `first_id` to `last_id` inclusive, or return None if none exist."""
        if not any(first_id <= batch_id <= last_id for batch_id in self.batch_ids()):
            return None
        return (
            self._scan()
            .filter(col(_BATCH_COLUMN).between(first_id, last_id))
            .drop(_BATCH_COLUMN)
        )

    def _scan(self) -> DataFrame:
        return self.folder.spark.read.load(self.folder.path, "parquet", self._schema)

    def _partition(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"

"""Publish a set of tables as one numbered version; the highest version is the current one."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfproof.session import run_concurrently
from shelfproof.storage import Folder

logger = logging.getLogger(__name__)

_VERSION_PREFIX = "v"


class Delivery:
    """One version of a set of Parquet tables. It stays readable after a later one is published."""

    def __init__(self, folder: Folder, schemas: Mapping[str, StructType] | None = None):
        self.folder = folder
        self._schemas = dict(schemas or {})

    @property
    def version(self) -> int:
        return int(self.folder.path.rpartition(f"/{_VERSION_PREFIX}")[2])

    def table_names(self) -> list[str]:
        return self.folder.names()

    def read(self, name: str) -> DataFrame:
        """Read a table, skipping schema inference if this run wrote it."""
        path = (self.folder / name).path
        return self.folder.spark.read.load(path, "parquet", self._schemas.get(name))

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Add tables to a delivery that is still a draft."""
        writes = {
            name: partial(table.write.parquet, (self.folder / name).path)
            for name, table in tables.items()
        }
        run_concurrently(self.folder.spark, writes)
        self._schemas |= {name: table.schema for name, table in tables.items()}

    def promote(self, root: Folder, version: int | None = None) -> Delivery:
        """Commit this draft as a version under `root`, by default the next one."""
        return Delivery(promote(self.folder, root, version), self._schemas)


def publish(
    spark: SparkSession,
    folder: str | Folder,
    tables: Mapping[str, DataFrame],
    version: int | None = None,
) -> Delivery:
    """Atomically publish `tables` as the current delivery of `folder`.

    Pass an explicit `version` to make retries idempotent: an existing version is not rewritten.
    """
    root = Folder(spark, folder)
    if version is not None and _version_folder(root, version).exists():
        return Delivery(_version_folder(root, version))
    with root.draft() as draft_folder:
        draft = Delivery(draft_folder)
        draft.write(tables)
        return draft.promote(root, version)


def publish_csv(delivery: Delivery, folder: str | Folder) -> Folder:
    """Publish a copy of a delivery as CSV files with headers, for spreadsheet users."""
    root = Folder(delivery.folder.spark, folder)
    with root.draft() as draft:
        for name in delivery.table_names():
            delivery.read(name).write.csv(
                (draft / name).path,
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
        return promote(draft, root)


def get_current_delivery(spark: SparkSession, folder: str | Folder) -> Delivery | None:
    """Return the latest committed delivery in `folder`, or None if there is none."""
    version = get_current_version(Folder(spark, folder))
    return Delivery(version) if version else None


def get_current_version(root: Folder) -> Folder | None:
    """Return the folder of the highest version under `root`, or None if there is none."""
    versions = root.numbers(_VERSION_PREFIX)
    return _version_folder(root, versions[-1]) if versions else None


def promote(draft: Folder, root: Folder, version: int | None = None) -> Folder:
    """Commit a finished draft as a version under `root`, by default the next one."""
    if version is None:
        version = max(root.numbers(_VERSION_PREFIX), default=0) + 1
    target = _version_folder(root, version)
    draft.rename(target)
    logger.info("Published %s", target)
    return target


def _version_folder(root: Folder, version: int) -> Folder:
    return root / f"{_VERSION_PREFIX}{version:06d}"

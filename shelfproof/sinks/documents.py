"""Versioned Markdown documents of any length, each replaced atomically when republished."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from shelfproof.sinks.deliveries import get_current_version, promote
from shelfproof.storage import Folder

_PART_PREFIX = "part-"


def publish_documents(
    paragraphs: DataFrame, document_col: str, order_by: Sequence[str], folder: Folder
) -> None:
    """Write each document's `text`, sorted by `order_by`, as a new version of `folder/<document>`.

    Rows are range-partitioned, so a document does not have to fit in one task. A long document is
    split into numbered part files; concatenating them in name order gives the full text.
    """
    lines = (
        paragraphs.repartitionByRange(document_col, *order_by)
        .sortWithinPartitions(document_col, *order_by)
        .select(document_col, concat("text", lit("\n")))
    )
    with folder.draft() as draft:
        lines.write.partitionBy(document_col).text(draft.path)
        for partition in draft.names(f"{document_col}="):
            partition_folder = draft / partition
            for number, part in enumerate(
                partition_folder.names(_PART_PREFIX), start=1
            ):
                (partition_folder / part).rename(
                    partition_folder / f"{_PART_PREFIX}{number:05d}.md"
                )
            promote(partition_folder, folder / partition.partition("=")[2])


def list_document_parts(folder: Folder, name: object) -> list[Folder]:
    """List the part files of a document's current version in order; empty if never published."""
    version = get_current_version(folder / str(name))
    return [version / part for part in version.names(_PART_PREFIX)] if version else []

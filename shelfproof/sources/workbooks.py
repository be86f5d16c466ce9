"""Read multiple Excel workbooks as one table. Each task parses the files in its partition."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    raise_error,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfproof.functions.coercion import try_cast_text
from shelfproof.operators.reuse import ensure_min_partitions
from shelfproof.sources.xlsx import iter_sheet_rows

_RECORDS_PER_BATCH = 10_000
_SCAN_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an .xlsx file or folder into the `erp_workbooks` schema; `file_id` hashes the path."""
    files = spark.read.load(
        str(path),
        format="binaryFile",
        pathGlobFilter="*.xlsx",
        recursiveFileLookup=True,
    )
    return files.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("landed_at"),
        "content",
    )


def read_workbook_table(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the workbooks at `path` as one table. The read fails if any workbook is unreadable."""
    scan_df = scan_workbooks(read_workbook_files(spark, path), list(columns))
    read_error = raise_error(concat_ws(" is unreadable: ", "file_name", "problem"))
    validated_df = scan_df.withColumn(
        "sheet_row",
        when(col("problem").isNull(), col("sheet_row")).otherwise(read_error),
    )
    return extract_typed_rows(validated_df, columns).select(*columns)


def scan_workbooks(workbooks: DataFrame, column_names: Sequence[str] = ()) -> DataFrame:
    """Parse each workbook once, as input for `extract_file_summaries` and `extract_typed_rows`.

    Returns one summary record per file and, if `column_names` is not empty, one per data row.
    """
    files = ensure_min_partitions(workbooks.select("file_id", "file_name", "content"))
    return files.mapInArrow(
        partial(_scan_batches, column_names=list(column_names)),
        from_arrow_schema(_SCAN_SCHEMA),
    )


def extract_file_summaries(scan_df: DataFrame) -> DataFrame:
    """Return each file's header and data row count, or its parse error if it is unreadable."""
    return scan_df.where(col("sheet_row").isNull()).drop("sheet_row", "cells")


def extract_typed_rows(scan_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return typed data rows with their file id and row number; failed casts become null."""
    return scan_df.where(col("sheet_row").isNotNull()).select(
        "file_id",
        "sheet_row",
        *(
            try_cast_text(col("cells")[position], data_type).alias(name)
            for position, (name, data_type) in enumerate(columns.items())
        ),
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for file in batch.to_pylist()
        for record in _scan_file(column_names, **file)
    )
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _SCAN_SCHEMA)


def _scan_file(
    column_names: list[str], file_id: int, file_name: str, content: bytes | None
) -> Iterator[dict]:
    summary = {"file_id": file_id, "file_name": file_name}
    try:
        # Read the whole sheet first so that a truncated file does not emit partial results.
        rows = dict(iter_sheet_rows(content or b""))
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives and XML raise many exception types; none should block the other files.
        yield {**summary, "problem": f"{type(error).__name__}: {error}"}
        return
    header = sorted(rows.pop(1, {}).items())
    yield {**summary, "header": [name for _, name in header], "data_rows": len(rows)}
    if column_names:
        first_column_by_name = {name: column_no for column_no, name in reversed(header)}
        column_numbers = [first_column_by_name.get(name) for name in column_names]
        for row_no, cells in rows.items():
            yield {
                "file_id": file_id,
                "sheet_row": row_no,
                "cells": [cells.get(c) for c in column_numbers],
            }

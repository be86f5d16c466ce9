"""Batch and streaming readers for the input tables in a folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfproof.functions.coercion import try_cast_text
from shelfproof.settings import ParameterError
from shelfproof.sources.pages import read_page_files
from shelfproof.sources.schemas import TABLE_SCHEMAS, to_ddl
from shelfproof.sources.workbooks import read_workbook_table
from shelfproof.storage import Folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the first of `name.parquet`, `name.csv` or `name.xlsx` found, using the declared schema.

    Each may be a single file or a folder of files. Values are not cleaned. Feed pages may instead
    be raw files in a `feed_documents.xml` folder, provided the table exists in no other format.
    """
    if page_folder := _find_page_folder(spark, folder, name):
        return read_page_files(spark.read, page_folder.path)
    for extension, read_fn in _READERS.items():
        location = Folder(spark, folder) / f"{name}.{extension}"
        if location.exists():
            return read_fn(spark, location.path, TABLE_SCHEMAS[name])
    raise FileNotFoundError(
        f"{folder} holds no table {name} (tried {', '.join(_READERS)})"
    )


def read_table_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if missing, such as state before the first run."""
    try:
        return read_table(spark, folder, name)
    except FileNotFoundError:
        return create_empty_df(spark, TABLE_SCHEMAS[name])


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return spark.range(0).select(
        *(lit(None).cast(t).alias(name) for name, t in columns.items())
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files or raw feed pages as they arrive."""
    # By default the file source skips files more than a week older than the newest one it has read.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if page_folder := _find_page_folder(spark, folder, name):
        return read_page_files(reader, page_folder.path)
    if not (Folder(spark, folder) / f"{name}.parquet").exists():
        raise FileNotFoundError(f"{folder} holds no {name}.parquet")
    # The file source treats a plain path as a directory; a glob also matches a single file.
    location = Folder(spark, folder) / f"{{{name}.parquet}}"
    return reader.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(location.path)


def _find_page_folder(spark: SparkSession, folder: str, name: str) -> Folder | None:
    location = Folder(spark, folder) / f"{name}.xml"
    if name != "feed_documents" or not location.exists():
        return None
    for extension in _READERS:
        if (Folder(spark, folder) / f"{name}.{extension}").exists():
            raise ParameterError(
                f"{folder} holds both {name}.xml and {name}.{extension}; keep one"
            )
    return location


def _read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).parquet(path)


def _read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a CSV, matching columns by header name because Spark applies a schema by position."""
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    missing_columns = {
        name: lit(None).cast("string") for name in columns if name not in raw_df.columns
    }
    return raw_df.withColumns(missing_columns).select(
        *(
            try_cast_text(col(name), data_type).alias(name)
            for name, data_type in columns.items()
        )
    )


_READERS = {"parquet": _read_parquet, "csv": _read_csv, "xlsx": read_workbook_table}

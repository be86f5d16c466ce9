"""Read raw feed files saved by a fetcher into the `feed_documents` schema.

Pages are stored at `<run date>/<source id>.xml`, such as `2025-12-01/17.xml`. Additional pages from
the same source add a suffix to the id: `17-2.xml`. Any other path cannot be mapped to a source and
run; it is recorded in the extra `misnamed` column so that the file is reported as a rejected page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    lit,
    nullif,
    regexp_extract,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PAGE_PATH_PATTERN = r"/(\d{4}-\d\d-\d\d)/(\d+)[^/]*\.xml\z"


def read_page_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the pages under `path` as a batch or stream. `run_at` is midnight UTC on the run date.

    `document_id` hashes the run date and file name, so it is stable if the root folder is moved.
    """
    files = reader.load(path, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True)
    path_suffix, run_date, raw_source_id = (
        regexp_extract("path", _PAGE_PATH_PATTERN, group) for group in range(3)
    )
    # Fall back to Latin-1, which nearly all non-UTF-8 feeds use and which can decode any bytes.
    body = coalesce(
        try_validate_utf8(col("content").cast("string")),
        decode("content", "ISO-8859-1"),
    )
    source_id = raw_source_id.try_cast("bigint")
    run_at = concat(nullif(run_date, lit("")), lit("T00:00:00Z")).try_cast("timestamp")
    misnamed_path = when(source_id.isNull() | run_at.isNull(), col("path"))
    return files.select(
        xxhash64(coalesce(misnamed_path, path_suffix)).alias("document_id"),
        source_id.alias("source_id"),
        run_at.alias("run_at"),
        body.alias("body"),
        misnamed_path.alias("misnamed"),
    )

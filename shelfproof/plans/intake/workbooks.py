"""Schema validation for landed workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    lit,
    size,
    when,
)

from shelfproof.sources.schemas import PRODUCT_COLUMNS
from shelfproof.sources.workbooks import extract_file_summaries


def check_workbook_schemas(
    scan: DataFrame, required: Sequence[str] = tuple(PRODUCT_COLUMNS)
) -> DataFrame:
    """Check that each file is readable and has the `required` columns, listing any differences."""
    expected = lit(list(required))
    missing = array_except(expected, "header")
    extra = F.filter("header", lambda name: ~array_contains(expected, name))
    status = (
        when(col("problem").isNotNull(), "unreadable")
        .when(size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return extract_file_summaries(scan).select(
        "file_id",
        "file_name",
        status.alias("verdict"),
        array_join(missing, ",").alias("missing_columns"),
        array_join(extra, ",").alias("extra_columns"),
        "data_rows",
        "problem",
    )

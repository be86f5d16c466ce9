"""Cast and validate manually entered sheets of new products, in which every cell is a string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from shelfproof.functions.coercion import try_cast_text, is_not_blank
from shelfproof.functions.text import concat_matching_names
from shelfproof.operators.joins import SaltConfig, join_lookup
from shelfproof.operators.reshape import explode_rows, with_column_evaluated_once
from shelfproof.sources.schemas import PRODUCT_COLUMNS

_NUMERIC_COLUMNS = {
    name: dtype for name, dtype in PRODUCT_COLUMNS.items() if dtype != "string"
}


def cast_staging_rows(staging: DataFrame) -> DataFrame:
    """Cast rows to the ERP schema. Failed casts become null and are listed in `failed_columns`."""
    failed_columns = concat_matching_names(
        {name: _cast_failed(name) for name in _NUMERIC_COLUMNS}
    )
    return _with_typed_struct(staging).select(
        "row_id", "typed.*", failed_columns.alias("failed_columns")
    )


def failed_cells(staging: DataFrame) -> DataFrame:
    """Return each cell that fails to cast, with its raw text for manual correction."""
    cells = (
        (_cast_failed(name), name, dtype, col(name))
        for name, dtype in _NUMERIC_COLUMNS.items()
    )
    return (
        _with_typed_struct(staging)
        .select(
            "row_id",
            explode_rows(
                ["failed", "column_name", "expected_type", "cell_text"], cells
            ),
        )
        .filter("failed")
        .drop("failed")
    )


def find_duplicate_keys(staging: DataFrame) -> DataFrame:
    """Return each row with a duplicated product id, flagging ids whose rows have different values."""
    typed_rows = cast_staging_rows(staging).dropna(subset=["product_id"])
    values = struct(*(name for name in PRODUCT_COLUMNS if name != "product_id"))
    duplicate_keys = (
        typed_rows.groupBy("product_id")
        .agg(
            count("*").alias("occurrences"),
            F.min("row_id").alias("first_row_id"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
        .filter(col("occurrences") > 1)
    )
    product_id = try_cast_text(col("product_id"), PRODUCT_COLUMNS["product_id"])
    ids = with_column_evaluated_once(
        staging.select("row_id", "product_id"), "product_id", product_id
    )
    salt = SaltConfig.measured(ids, "product_id", by="row_id")
    return join_lookup(ids, duplicate_keys, "product_id", "inner", salt)


def _with_typed_struct(staging: DataFrame) -> DataFrame:
    typed_columns = (
        try_cast_text(col(name), dtype).alias(name)
        for name, dtype in PRODUCT_COLUMNS.items()
    )
    return with_column_evaluated_once(staging, "typed", struct(*typed_columns))


def _cast_failed(name: str) -> Column:
    return is_not_blank(col(name)) & col("typed")[name].isNull()

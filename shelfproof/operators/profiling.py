"""Data profiling for any table: row counts, missing values, duplicates and value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnan,
    octet_length,
    sha2,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from shelfproof.operators.reshape import explode_rows

# A sketch of 2**16 hashes estimates a distinct count to within about 0.4%.
_SKETCH_BITS = 16
_DIGEST_LENGTH = 64


def column_profile(df: DataFrame) -> DataFrame:
    """Return the row, missing (null or NaN), exact distinct and duplicate counts per column."""
    columns = {name: _nan_to_null(df, name) for name in df.columns}
    counts_df = df.agg(
        count("*").alias("row_count"),
        array(*map(count, columns.values())).alias("filled"),
        array(*(count_distinct(_hash_long_text(df, name)) for name in columns)).alias(
            "different"
        ),
    )
    row_count = col("row_count")

    def build_profile_row(position: int, name: str) -> tuple:
        null_count = row_count - col("filled")[position]
        distinct_count = col("different")[position]
        return (
            name,
            row_count,
            null_count,
            distinct_count,
            row_count - distinct_count - (null_count > 0).cast("int"),
        )

    output_cols = [
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "duplicate_count",
    ]
    return counts_df.select(
        explode_rows(
            output_cols, (build_profile_row(*column) for column in enumerate(columns))
        )
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each non-null value (cast to string) per column, in one scan."""
    name_value_pairs = ((name, col(name).cast("string")) for name in columns)
    return (
        df.select(explode_rows(["column_name", "category"], name_value_pairs))
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
    )


def missingness_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and share of each combination of `no_<column>` missing-value flags."""
    missing_flags = [
        _nan_to_null(df, name).isNull().alias(f"no_{name}") for name in columns
    ]
    patterns_df = df.groupBy(*missing_flags).agg(count("*").alias("row_count"))
    # The unpartitioned window processes at most 2 ** len(columns) rows.
    total_rows = F.sum("row_count").over(Window.partitionBy())
    return patterns_df.withColumn("share", col("row_count") / total_rows)


def estimate_key_cardinality(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the key's `filled_rows` and `distinct_estimate`, without shuffling keys.

    The theta sketch keeps the smallest hashes, so row order and duplicates do not affect the
    estimate. The key is hashed first because the sketch would ignore empty strings.
    """
    sketch = theta_sketch_agg(xxhash64(key), _SKETCH_BITS)
    return df.filter(col(key).isNotNull()).agg(
        count("*").alias("filled_rows"),
        theta_sketch_estimate(sketch).alias("distinct_estimate"),
    )


def _hash_long_text(df: DataFrame, name: str) -> Column:
    """Replace long strings with their SHA-256 digest to reduce shuffle size; NaN becomes null."""
    if dict(df.dtypes)[name] != "string":
        return _nan_to_null(df, name)
    return when(octet_length(name) < _DIGEST_LENGTH, col(name)).otherwise(
        sha2(name, 256)
    )


def _nan_to_null(df: DataFrame, name: str) -> Column:
    is_float = dict(df.dtypes)[name] in ("float", "double")
    return when(~isnan(name), col(name)) if is_float else col(name)

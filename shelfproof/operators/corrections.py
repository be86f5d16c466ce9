"""Data cleaning with a cell-level audit log.

The cleaned table and its audit log derive from the same list of corrections, so they stay in sync.
Both are plain projections, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from shelfproof.operators.reshape import explode_rows


@dataclass(frozen=True)
class Correction:
    """A cleaning rule for one column.

    Attributes:
        column: the column to correct.
        corrected: builds the expression for the corrected value from the original row.
        anomaly: describes the problem with a cell that differs from its corrected value.
        treatment: describes the fix and its rationale.
    """

    column: str
    corrected: Callable[[], Column]
    anomaly: str
    treatment: str

    def applies(self) -> Column:
        return ~col(self.column).eqNullSafe(self.corrected())


def apply_corrections(df: DataFrame, corrections: Sequence[Correction]) -> DataFrame:
    """Apply the corrections and add a `corrections` column counting each row's changed cells."""
    corrected_columns = {
        correction.column: correction.corrected() for correction in corrections
    }
    return df.withColumns(
        {**corrected_columns, "corrections": _count_changed_cells(corrections)}
    )


def list_corrections(
    df: DataFrame, corrections: Sequence[Correction], keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed cell, with old and new values as numbers or text by column type."""

    def build_audit_entry(correction: Correction) -> tuple:
        old_and_new = [col(correction.column), correction.corrected()]
        nulls = [lit(None)] * 2
        is_numeric = isinstance(df.schema[correction.column].dataType, NumericType)
        return (
            correction.applies(),
            correction.column,
            correction.anomaly,
            *(value.cast("double") for value in (old_and_new if is_numeric else nulls)),
            *(value.cast("string") for value in (nulls if is_numeric else old_and_new)),
            correction.treatment,
        )

    output_cols = ["_applies", "column_name", "anomaly"]
    output_cols += ["old_number", "new_number", "old_text", "new_text", "treatment"]
    return (
        df.filter(_count_changed_cells(corrections) > 0)
        .select(*keys, explode_rows(output_cols, map(build_audit_entry, corrections)))
        .filter("_applies")
        .drop("_applies")
    )


def _count_changed_cells(corrections: Sequence[Correction]) -> Column:
    return sum((correction.applies().cast("int") for correction in corrections), lit(0))

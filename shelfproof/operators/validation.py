"""Declarative validation that collects every failure and quarantines invalid rows.

All rules are evaluated in one scan. Only uniqueness rules add a shuffle, and only of the key
column: duplicate keys are computed once, and full rows are shuffled only if there are too many
duplicate keys to broadcast.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    format_string,
    lit,
    when,
)

from shelfproof.functions.coercion import try_cast_text, is_not_blank
from shelfproof.functions.text import concat_matching_names
from shelfproof.operators.joins import join_lookup, find_duplicate_keys
from shelfproof.operators.reshape import explode_rows
from shelfproof.operators.reuse import broadcast_or_materialize

BLOCK = "block"
ALERT = "alert"
OK = "ok"

UNIQUE = "unique"
TYPE = "type"
MISSING_COLUMN = "missing_column"
REASON_SEPARATOR = " · "

_KEY_COUNT_PREFIX = "_repeats_"
_RULE_METADATA_COLUMNS = ["column_name", "check_name", "severity", "message"]


class ValidationError(ValueError):
    """Raised when a table violates blocking rules."""


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column.

    Attributes:
        column: the column that failures are reported against.
        check: short name of the rule type.
        condition: Spark SQL predicate that valid rows satisfy. Null passes, as in a CHECK
            constraint.
        message: failure description for whoever has to fix the data.
        severity: `BLOCK` for invalid values, `ALERT` for suspicious but possible ones.
    """

    column: str
    check: str
    condition: str
    message: str
    severity: str = BLOCK

    def __post_init__(self) -> None:
        if self.severity not in (BLOCK, ALERT):
            raise ValueError(f"severity must be {BLOCK!r} or {ALERT!r}")

    def broken(self) -> Column:
        return expr(f"({self.condition}) IS FALSE")

    def description(self) -> tuple[str, str, str, str]:
        return self.column, self.check, self.severity, self.message


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(
        column, "not_null", f"`{column}` IS NOT NULL", f"{column} must be filled"
    )


def in_range(column: str, bounds: str, message: str | None = None) -> Rule:
    """Require the column to satisfy `bounds`, such as '> 0' or 'BETWEEN 1 AND 5'."""
    return Rule(
        column, "range", f"`{column}` {bounds}", message or f"{column} must be {bounds}"
    )


def one_of(column: str, allowed: Sequence[str]) -> Rule:
    """Require the column to be one of the `allowed` strings."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in allowed)
    in_list = ", ".join(f"'{value}'" for value in escaped)
    return Rule(
        column,
        "allowed",
        f"`{column}` IN ({in_list})",
        f"{column} must be in {in_list}",
    )


def unique(column: str) -> Rule:
    """Require unique values; every row with a duplicated value fails. Not supported on streams."""
    return Rule(
        column,
        UNIQUE,
        f"`{_KEY_COUNT_PREFIX}{column}` IS NULL",
        f"{column} must be unique",
    )


def with_key_counts(df: DataFrame, column: str) -> DataFrame:
    """Precompute the duplicate flag for `unique(column)`.

    Call this where the plan is already partitioned by `column`. A `Validation` of the final plan
    then needs no extra shuffle and does not recompute the plan.
    """
    key_count = F.count(column).over(Window.partitionBy(column))
    return df.withColumn(_KEY_COUNT_PREFIX + column, when(key_count > 1, True))


class Validation:
    """Validates a DataFrame against rules. Nothing is computed until a result is requested.

    Columns whose type differs from `types` are cast first, and values that cannot be cast fail.
    A missing declared column is a table-level failure, so it appears in `report` rather than on
    any row. Columns that no rule references are allowed.
    """

    def __init__(
        self,
        df: DataFrame,
        rules: Iterable[Rule],
        types: Mapping[str, str] | None = None,
    ):
        rules, types = list(rules), dict(types or {})
        self._columns = [
            name for name in df.columns if not name.startswith(_KEY_COUNT_PREFIX)
        ]
        declared_cols = dict.fromkeys([*types, *(rule.column for rule in rules)])
        self.missing_columns = [
            name for name in declared_cols if name not in self._columns
        ]

        self._typed, type_rules = _coerce_types(df, types)
        self._rules = type_rules + [
            rule for rule in rules if rule.column in self._columns
        ]
        self._blocking = [rule for rule in self._rules if rule.severity == BLOCK]

    def graded(self) -> DataFrame:
        """Return all rows with a `tier`, plus `failed_columns` and `reasons` for blocking rules."""
        alert_rules = [rule for rule in self._rules if rule.severity == ALERT]
        tier = (
            when(_any_rule_violated(self._blocking), BLOCK)
            .when(_any_rule_violated(alert_rules), ALERT)
            .otherwise(OK)
        )
        return self._rows.select(
            *self._columns, tier.alias("tier"), *self._explanations()
        )

    def sound(self) -> DataFrame:
        """Return the rows that pass all blocking rules."""
        return self._rows.filter(~_any_rule_violated(self._blocking)).select(
            *self._columns
        )

    def quarantined(self) -> DataFrame:
        """Return the blocked rows, uncorrected, with their `failed_columns` and `reasons`."""
        return self._rows.filter(_any_rule_violated(self._blocking)).select(
            *self._columns, *self._explanations()
        )

    def failures(
        self, keys: Sequence[str], severities: Sequence[str] = (BLOCK,)
    ) -> DataFrame:
        """Return one row per violation, with the offending value as a string in `failure_case`."""
        rules = [rule for rule in self._rules if rule.severity in severities]
        rule_results = [
            (rule.broken(), *rule.description(), _display_value(rule)) for rule in rules
        ]
        column_names = ["_broken", *_RULE_METADATA_COLUMNS, "failure_case"]
        return (
            self._rows.filter(_any_rule_violated(rules))
            .select(
                *keys,
                explode_rows(
                    column_names, rule_results or [(False, "", "", "", "", "")]
                ),
            )
            .filter("_broken")
            .drop("_broken")
        )

    def report(self) -> DataFrame:
        """Return the `failures` per rule and missing column, and whether the table `conforms`."""
        checks = [(rule.description(), count_if(rule.broken())) for rule in self._rules]
        checks += [
            ((name, MISSING_COLUMN, BLOCK, f"{name} is missing"), lit(1).cast("bigint"))
            for name in self.missing_columns
        ]
        counts_df = self._rows.agg(
            array(*(count for _, count in checks)).alias("_failures"),
            F.count("*").alias("rows_checked"),
            count_if(_any_rule_violated(self._blocking)).alias("_blocked"),
        )
        report_rows = (
            (*metadata, col("_failures")[i]) for i, (metadata, _) in enumerate(checks)
        )
        conforms = (col("_blocked") == 0) & lit(not self.missing_columns)
        return counts_df.select(
            explode_rows([*_RULE_METADATA_COLUMNS, "failures"], report_rows),
            "rows_checked",
            conforms.alias("conforms"),
        )

    def conforms(self) -> bool:
        """Return True if no column is missing and no row violates a blocking rule."""
        return (
            not self.missing_columns
            and self._rows.filter(_any_rule_violated(self._blocking)).isEmpty()
        )

    def enforce(self) -> None:
        """Raise `ValidationError` listing the violated blocking rules, if there are any."""
        violations_df = self.report().filter(
            (col("severity") == BLOCK) & (col("failures") > 0)
        )
        messages = [
            f"{row.message} ({row.failures} failures)"
            for row in violations_df.collect()
        ]
        if messages:
            raise ValidationError("; ".join(messages))

    @cached_property
    def _rows(self) -> DataFrame:
        df = self._typed
        for key in {rule.column for rule in self._rules if rule.check == UNIQUE}:
            if _KEY_COUNT_PREFIX + key not in df.columns:
                duplicate_keys = find_duplicate_keys(self._typed, key).toDF(
                    key, _KEY_COUNT_PREFIX + key
                )
                df = join_lookup(df, broadcast_or_materialize(duplicate_keys), key)
        return df

    def _explanations(self) -> list[Column]:
        violated_by_column = {
            name: _any_rule_violated(
                [rule for rule in self._blocking if rule.column == name]
            )
            for name in sorted({rule.column for rule in self._blocking})
        }
        reasons = (
            when(
                rule.broken(),
                format_string("%s = %s", lit(rule.column), _display_value(rule)),
            )
            for rule in self._blocking
        )
        return [
            concat_matching_names(violated_by_column).alias("failed_columns"),
            concat_ws(REASON_SEPARATOR, *reasons).alias("reasons"),
        ]


def _coerce_types(
    df: DataFrame, types: Mapping[str, str]
) -> tuple[DataFrame, list[Rule]]:
    """Cast columns to their declared types, keeping the raw text for the returned type rules."""
    columns, rules = {}, []
    for name, actual_type in df.dtypes:
        expected_type = types.get(name, actual_type)
        if expected_type != actual_type:
            raw_text = col(name).cast("string")
            columns[name] = try_cast_text(raw_text, expected_type)
            columns[f"_text_{name}"] = when(is_not_blank(raw_text), raw_text)
            cast_succeeded = f"`{name}` IS NOT NULL OR `_text_{name}` IS NULL"
            rules.append(
                Rule(
                    name,
                    TYPE,
                    cast_succeeded,
                    f"{name} must be of type {expected_type}",
                )
            )
    return df.withColumns(columns), rules


def _any_rule_violated(rules: Sequence[Rule]) -> Column:
    return reduce(operator.or_, (rule.broken() for rule in rules), lit(False))


def _display_value(rule: Rule) -> Column:
    return col(f"_text_{rule.column}" if rule.check == TYPE else rule.column).cast(
        "string"
    )

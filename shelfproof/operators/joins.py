"""Skew-resistant joins and pre-join cardinality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfproof.operators.reshape import union_all
from shelfproof.operators.reuse import get_target_parallelism, broadcast_or_materialize

CARDINALITIES = ("one_to_one", "many_to_one", "one_to_many", "many_to_many")
MAX_EXAMPLE_KEYS = 10
MAX_BROADCAST_KEYS = 200_000

_SKEW_SAMPLE_FRACTION = 0.01
_MAX_SALTED_KEYS = 100
_MIN_SAMPLE_OCCURRENCES = 20


class CardinalityError(ValueError):
    """Raised when a join would duplicate rows, or already has."""


@dataclass(frozen=True)
class SaltConfig:
    """Salting settings that `join_lookup` uses to spread skewed keys across tasks.

    Attributes:
        by: the column hashed into the salt; it should differ between rows that share a key.
        frequent: the hot keys to salt. Rows with a null key are always salted.
    """

    by: str
    frequent: Sequence[object] = ()

    @classmethod
    def measured(cls, df: DataFrame, key: str, by: str) -> SaltConfig:
        """Build a config from the keys that `find_hot_keys` detects in `df`."""
        return cls(by, find_hot_keys(df, key))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to 100 values of `key` estimated by sampling to fill at least half a task each.

    `df` should be a plain scan. A single-partition input is too small to matter and is not read.
    """
    if df.rdd.getNumPartitions() <= 1:
        return []
    counts_df = df.select(key).sample(_SKEW_SAMPLE_FRACTION, seed=0).rollup(key).count()
    # The first row is the sample's grand total, which `rollup` reports under a null key.
    top_counts = counts_df.orderBy(desc("count")).take(_MAX_SALTED_KEYS + 1)
    half_task_rows = (
        top_counts[0][1] / get_target_parallelism(df.sparkSession) / 2
        if top_counts
        else 0
    )
    min_count = max(half_task_rows, _MIN_SAMPLE_OCCURRENCES)
    return [
        value for value, count in top_counts if value is not None and count >= min_count
    ]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | tuple[str, str],
    how: str = "left",
    salt: SaltConfig | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    `on` is either the shared join key or a (left, right) pair, in which case both columns are kept.

    Rows with a hot key listed in `salt` are spread across all tasks, and their lookup rows are
    replicated to match. Any other skew is left to adaptive query execution (AQE). AQE splits a
    partition only if both sides come directly from a shuffle, which is not true of a table just
    aggregated on the key; adding a bucket to the join condition forces that shuffle.
    """
    left_key, right_key = (on, "_lookup_key") if isinstance(on, str) else on
    if isinstance(on, str):
        lookup_df = lookup_df.withColumnRenamed(on, right_key)

    left_bucket = xxhash64(left_key)
    right_bucket = xxhash64(right_key)
    if salt and salt.frequent:
        num_salts = 4 * get_target_parallelism(df.sparkSession)
        hot_keys = list(salt.frequent)
        row_salt = pmod(xxhash64(salt.by), lit(num_salts))
        left_bucket = when(col(left_key).isin(hot_keys), row_salt).otherwise(
            left_bucket
        )
        all_salts = when(
            col(right_key).isin(hot_keys), sequence(lit(0), lit(num_salts - 1))
        )
        right_bucket = explode(all_salts.otherwise(array(right_bucket)))
    if salt:
        left_bucket = when(isnull(left_key), xxhash64(salt.by)).otherwise(left_bucket)

    join_conditions = [left_bucket == col("_bucket"), col(left_key) == col(right_key)]
    joined_df = df.join(
        lookup_df.withColumn("_bucket", right_bucket), join_conditions, how
    )
    return joined_df.drop("_bucket", "_lookup_key")


def join_lookup_preserving_partitioning(
    df: DataFrame, lookup_df: DataFrame, on: tuple[str, str], salt: SaltConfig
) -> DataFrame:
    """Left-join a `lookup_df` with one row per key, preserving its partitioning on that key.

    Rows with a hot or null key pass through the join under synthetic keys that distribute them
    evenly. Hot keys are then matched by broadcasting their few lookup rows.
    """
    left_key, right_key = map(col, on)
    is_regular_key = coalesce(
        ~left_key.isin(*salt.frequent) & left_key.isNotNull(), lit(False)
    )
    synthetic_key = col(salt.by).cast(lookup_df.schema[on[1]].dataType)
    join_key = when(is_regular_key, left_key).otherwise(synthetic_key)
    joined_df = df.join(lookup_df, [join_key == right_key, is_regular_key], "left")
    if not salt.frequent:
        return joined_df
    hot_lookup_df = lookup_df.filter(right_key.isin(*salt.frequent)).select(
        struct("*").alias("_match")
    )
    return (
        joined_df.join(
            broadcast(hot_lookup_df), left_key == col("_match")[on[1]], "left"
        )
        .withColumns(
            {name: coalesce(name, col("_match")[name]) for name in lookup_df.columns}
        )
        .drop("_match")
    )


def prefilter_by_keys(
    df: DataFrame,
    batch_df: DataFrame,
    on: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi-join `df` to the keys of `batch_df`, or return it as is if they exceed `max_keys`.

    Spark cannot broadcast the left side of an outer or anti join, so a small batch would shuffle
    an entire large table. With this prefilter, the table is only scanned. `batch_df` should be
    materialized.
    """
    keys_df = batch_df.select(*on).distinct()
    collected_keys = keys_df.limit(max_keys + 1).toArrow()
    if collected_keys.num_rows > max_keys:
        return df
    local_keys_df = batch_df.sparkSession.createDataFrame(
        collected_keys, keys_df.schema
    )
    return df.join(broadcast(local_keys_df), list(on), "left_semi")


def join_groups(
    df: DataFrame, groups_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-group table. The join is null-safe, matching `groupBy` semantics."""
    key_aliases = {name: f"_group_{name}" for name in by}
    # Null-safe key lookups are twice as slow, so use them only for nullable group keys.
    join_conditions = [
        (
            col(left_key).eqNullSafe(col(right_key))
            if groups_df.schema[left_key].nullable
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in key_aliases.items()
    ]
    return df.join(
        groups_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's aggregate statistics to its rows. `stats_df` is evaluated eagerly.

    Without `by`, `stats_df` has at most one row, and its values are added as literals.
    """
    if by:
        return join_groups(df, broadcast_or_materialize(stats_df), by, "left")
    row = stats_df.first() or [None] * len(stats_df.columns)
    return df.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(stats_df.schema, row)
        }
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of `key` that occur more than once, with their `occurrences`."""
    counts_df = df.groupBy(key).agg(F.count("*").alias("occurrences"))
    return counts_df.filter(col(key).isNotNull() & (col("occurrences") > 1))


@dataclass(frozen=True)
class JoinContract:
    """A left equi-join and its expected cardinality. Null keys never match."""

    name: str
    left: DataFrame
    left_key: str
    right: DataFrame
    right_key: str
    relation: str

    def __post_init__(self) -> None:
        if self.relation not in CARDINALITIES:
            raise ValueError(f"relation must be one of {CARDINALITIES}")

    def check(self) -> DataFrame:
        """Return one row: duplicate key counts per side, joined row count and pass/fail result.

        Computed from per-key counts, so even a join that would explode is cheap to check.
        """
        left_count = col("left")
        right_count = col("right")
        has_key = col("key").isNotNull()
        fanout = when(has_key & (right_count > 0), right_count).otherwise(1)
        totals_df = self._key_counts().agg(
            coalesce(F.sum(left_count), lit(0)).alias("left_rows"),
            count_if(has_key & (left_count > 1)).alias("left_repeated"),
            count_if(has_key & (right_count > 1)).alias("right_repeated"),
            coalesce(F.sum(left_count * fanout), lit(0)).alias("joined_rows"),
        )
        actual_cardinalities = [
            when(col(f"{side}_repeated") > 0, "many").otherwise("one")
            for side in ("left", "right")
        ]
        violation_count = sum(
            (col(f"{side}_repeated") for side in self._unique_sides()), lit(0)
        )
        return totals_df.select(
            lit(self.name).alias("join_name"),
            "*",
            concat_ws("_to_", *actual_cardinalities).alias("relation"),
            (violation_count == 0).alias("holds"),
        )

    def offending_keys(self) -> DataFrame:
        """Return every key that is duplicated on a side declared unique."""
        all_keys_df = union_all(
            keys_df.select(lit(side).alias("side"), "key")
            for side, keys_df in self._keys().items()
        )
        return (
            all_keys_df.filter(
                col("side").isin(self._unique_sides()) & col("key").isNotNull()
            )
            .groupBy("side", "key")
            .agg(F.count("*").alias("occurrences"))
            .filter(col("occurrences") > 1)
            .select(
                lit(self.name).alias("join_name"),
                "side",
                col("key").cast("string"),
                "occurrences",
            )
        )

    def enforce(self) -> None:
        """Raise `CardinalityError` with example duplicate keys if the contract is violated."""
        examples = self.offending_keys().orderBy("side", "key").take(MAX_EXAMPLE_KEYS)
        if examples:
            keys = ", ".join(f"{row.key!r} ({row.side})" for row in examples)
            raise CardinalityError(
                f"{self.name} is not {self.relation}; repeated keys: {keys}"
            )

    def _unique_sides(self) -> list[str]:
        expected = zip(("left", "right"), self.relation.split("_to_"))
        return [side for side, cardinality in expected if cardinality == "one"]

    def _keys(self) -> dict[str, DataFrame]:
        return {
            "left": self.left.select(col(self.left_key).alias("key")),
            "right": self.right.select(col(self.right_key).alias("key")),
        }

    def _key_counts(self) -> DataFrame:
        tagged_df = union_all(
            keys_df.withColumn(side, lit(1)) for side, keys_df in self._keys().items()
        )
        return tagged_df.groupBy("key").agg(
            F.count("left").alias("left"), F.count("right").alias("right")
        )

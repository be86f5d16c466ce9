"""Validate candidate rows, admit new products to the catalog and record why others are rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from shelfproof.operators.joins import SaltConfig, join_lookup, with_group_stats
from shelfproof.operators.reshape import union_all
from shelfproof.operators.reuse import materialize
from shelfproof.operators.validation import ALERT, BLOCK, OK
from shelfproof.plans.catalog.build import (
    Extracts,
    ShopLookup,
    build_correction_log,
    enrich,
)
from shelfproof.plans.catalog.quality import validate_updates
from shelfproof.settings import DEFAULT_ASSUMPTIONS, Assumptions
from shelfproof.sources.schemas import PRODUCT_COLUMNS

# Lineage columns. Deduplication keeps the first row in this sort order.
ORIGIN_COLUMNS = ("origin", "origin_id", "sheet_row")

_ADMITTED_DETAIL_COLUMNS = (
    "price",
    "stock_quantity",
    "taux_marque",
    "valo_stock",
    "failed_columns",
)


def build_candidate_rows(
    staging_rows: DataFrame, workbook_rows: DataFrame, bad_files: DataFrame
) -> DataFrame:
    """Union typed staging and workbook rows, with `ORIGIN_COLUMNS` and an `offered` value struct."""
    bad_file_flags = bad_files.select("file_id", lit(True).alias("bad_file"))
    staging_origin = {
        "origin": lit("staging"),
        "origin_id": col("row_id"),
        "sheet_row": lit(0),
    }
    workbook_origin = {"origin": lit("workbook"), "origin_id": col("file_id")}
    sources = [
        staging_rows.withColumns(staging_origin),
        with_group_stats(workbook_rows, bad_file_flags, ["file_id"]).withColumns(
            workbook_origin
        ),
    ]
    values = struct(*(name for name in PRODUCT_COLUMNS if name != "product_id"))
    return union_all(sources).select(
        *ORIGIN_COLUMNS, "product_id", "bad_file", values.alias("offered")
    )


def admit_candidates(
    candidates: DataFrame,
    extracts: Extracts,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> dict[str, DataFrame]:
    """Return the extended `catalog`, the `admitted` and `refused` rows, and new `corrections`."""
    candidates = materialize(candidates)
    checked_ids = materialize(_check_candidate_ids(candidates, extracts.products))
    new_rows = checked_ids.filter(col("obstacle").isNull()).select(
        "product_id", "agreed.*"
    )
    shop = ShopLookup.of(extracts.links, extracts.posts).stored()
    validated = materialize(
        validate_updates(enrich(new_rows, shop, assumptions)).graded()
    )

    decisions = checked_ids.drop("agreed").join(validated, "product_id", "left")
    outcome = coalesce(
        when(col("bad_file"), "bad_file").when(col("product_id").isNull(), "no_id"),
        "obstacle",
        when(col("place") != col("first_place"), "copy"),
        "tier",
    )
    audit_log = join_lookup(
        candidates.withColumn("place", struct(*ORIGIN_COLUMNS)),
        decisions,
        "product_id",
        salt=SaltConfig.measured(candidates, "product_id", by="place"),
    ).select(
        *ORIGIN_COLUMNS,
        "product_id",
        outcome.alias("outcome"),
        *(
            when(outcome == col("tier"), col(name)).alias(name)
            for name in _ADMITTED_DETAIL_COLUMNS
        ),
        to_json("offered").alias("offered"),
    )
    audit_log = materialize(audit_log)
    is_admitted = col("outcome").isin(ALERT, OK)
    catalog = enrich(extracts.products, shop, assumptions)
    return {
        "catalog": catalog.union(
            validated.filter(col("tier") != BLOCK).select(*catalog.columns)
        ),
        "admitted": audit_log.filter(is_admitted),
        "refused": audit_log.filter(~is_admitted),
        "corrections": build_correction_log(new_rows),
    }


def _check_candidate_ids(candidates: DataFrame, products: DataFrame) -> DataFrame:
    """Return each id's first origin, `agreed` values and rejection reason (`obstacle`), if any."""
    existing_ids = products.select("product_id", lit(True).alias("known"))
    rejection_reason = when(col("known"), "known").when(
        col("agreed") != col("rival"), "conflict"
    )
    return (
        candidates.filter(col("bad_file").isNull() & col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min(struct(*ORIGIN_COLUMNS)).alias("first_place"),
            F.min("offered").alias("agreed"),
            F.max("offered").alias("rival"),
        )
        .join(existing_ids, "product_id", "left")
        .select(
            "product_id", "first_place", "agreed", rejection_reason.alias("obstacle")
        )
    )

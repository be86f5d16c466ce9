"""Intake jobs. Invalid cells and files are reported without failing the run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfproof.operators.reuse import materialize
from shelfproof.plans.catalog.build import read_extracts
from shelfproof.plans.intake import admission, staging
from shelfproof.plans.intake.workbooks import check_workbook_schemas
from shelfproof.settings import DEFAULT_ASSUMPTIONS, Assumptions
from shelfproof.sinks.deliveries import Delivery, publish
from shelfproof.sources.schemas import PRODUCT_COLUMNS
from shelfproof.sources.tables import read_table
from shelfproof.sources.workbooks import (
    read_workbook_files,
    scan_workbooks,
    extract_typed_rows,
)
from shelfproof.storage import Folder, tidy_up_after


def run_staging(
    spark: SparkSession, input_folder: str, output_folder: str | Folder
) -> Delivery:
    """Publish the staging rows as typed `products`, and the `failed_cells` with their raw text."""
    staging_df = read_table(spark, input_folder, "erp_staging")
    tables = {
        "products": staging.cast_staging_rows(staging_df),
        "failed_cells": staging.failed_cells(staging_df),
    }
    return publish(spark, output_folder, tables)


@tidy_up_after()
def run_workbooks(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    loose_files: bool = False,
) -> Delivery:
    """Publish typed workbook rows with lineage as `products`, and schema checks as `files`.

    Reads the `erp_workbooks` table, or the folder's .xlsx files if `loose_files` is set.
    """
    if loose_files:
        workbooks = read_workbook_files(spark, input_folder)
    else:
        workbooks = read_table(spark, input_folder, "erp_workbooks")
    scan = materialize(scan_workbooks(workbooks, list(PRODUCT_COLUMNS)))
    tables = {
        "products": extract_typed_rows(scan, PRODUCT_COLUMNS),
        "files": check_workbook_schemas(scan),
    }
    return publish(spark, output_folder, tables)


@tidy_up_after()
def run_new_products(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> Delivery:
    """Publish the `catalog` extended with valid new products from workbooks and staging sheets.

    Also publishes the `admitted` and `refused` rows with their lineage, the `corrections` applied
    to the new rows, and the `bad_files`.
    """
    workbooks = read_table(spark, input_folder, "erp_workbooks")
    scan = materialize(scan_workbooks(workbooks, list(PRODUCT_COLUMNS)))
    bad_files = check_workbook_schemas(scan).filter("verdict != 'ok'")
    candidates = admission.build_candidate_rows(
        staging.cast_staging_rows(read_table(spark, input_folder, "erp_staging")),
        extract_typed_rows(scan, PRODUCT_COLUMNS),
        bad_files,
    )
    tables = admission.admit_candidates(
        candidates, read_extracts(spark, input_folder), assumptions
    )
    return publish(spark, output_folder, tables | {"bad_files": bad_files})

"""Named report queries, each run on the catalog built from a folder's extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfproof.plans.catalog.build import clean_products, read_catalog, read_extracts
from shelfproof.plans.reports import jobs, sensitivity
from shelfproof.sources.tables import read_table
from shelfproof.storage import create_work_folder


def assumption_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the headline KPIs under alternatives to the unconfirmed sales and price assumptions.

    Evaluates three scenarios over the listed products: 'stated' (the baseline),
    'negative_prices_excluded' (dropped instead of corrected) and 'lifetime_sales' (sales treated
    as cumulative since each SKU was first posted).
    """
    return sensitivity.evaluate_scenarios(read_extracts(spark, folder))


def analysis_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for the 27 published tables behind the management report.

    Runs the full analysis on one catalog and reads the output back. One row per table and numeric
    column, with its row count, non-null count and sum of absolute values. The sum is null for the
    two tables that depend on random forests.
    """
    return jobs.compute_control_totals(
        jobs.run_reports(spark, folder, create_work_folder(spark, "reports"))
    )

"""Named intake queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from shelfproof.operators import profiling
from shelfproof.operators.ranking import with_running_totals
from shelfproof.operators.reshape import union_all
from shelfproof.plans.intake import jobs, staging
from shelfproof.plans.intake.workbooks import check_workbook_schemas
from shelfproof.sources.tables import read_table
from shelfproof.sources.workbooks import scan_workbooks
from shelfproof.storage import create_work_folder

EXTRACT_TABLES = ("erp_products", "web_links", "web_posts")
CATEGORICAL_COLUMNS = {
    "erp_products": ("stock_status", "onsale_web"),
    "web_posts": ("post_type", "product_type", "tax_status"),
}
JOIN_KEYS = {
    "web_links": "id_web",
    "web_posts": "sku",
    "erp_updates": "product_id",
    "feed_entries": "link",
}
POST_FIELDS = ("sku", "total_sales", "product_type", "post_type", "tax_status")


def source_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and columns of the three extracts to detect truncated input.

    One row per extract. Counts include blank and duplicate rows.
    """
    tables = {name: read_table(spark, folder, name) for name in EXTRACT_TABLES}
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, distinct and duplicate values in every column of the three extracts.

    One row per table and column, computed on the raw data. Null and NaN count as missing; an empty
    string does not. Counts are exact, so a key column should show no duplicates.
    """
    return union_all(
        profiling.column_profile(read_table(spark, folder, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in EXTRACT_TABLES
    )


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value frequencies for the categorical columns to reveal misspellings.

    One row per column and non-null value, compared without normalization, with its share of the
    column's non-null rows and its rank by frequency.
    """
    counts = union_all(
        profiling.count_values(read_table(spark, folder, name), columns)
        for name, columns in CATEGORICAL_COLUMNS.items()
    )
    ranked = with_running_totals(
        counts.withColumn("values", lit(1)),
        order=[desc("row_count"), "category"],
        amounts=["row_count", "values"],
        by=["column_name"],
    )
    return ranked.select(
        *counts.columns,
        (col("row_count") / col("row_count_total")).alias("share"),
        col("values_through").alias("rang"),
    )


def web_missingness_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find which fields of the shop export are missing together.

    One row per observed combination of missing fields. Blank rows and non-product posts show up
    as separate patterns.
    """
    return profiling.missingness_patterns(
        read_table(spark, folder, "web_posts"), POST_FIELDS
    )


def key_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate join key cardinality in the large tables to detect duplicates before a join.

    One row per key column, with its exact non-null count and its distinct count to about 1%. Only
    sketches are shuffled, so this is cheap to run before anything else.
    """
    return union_all(
        profiling.estimate_key_cardinality(read_table(spark, folder, name), key).select(
            lit(f"{name}.{key}").alias("key_name"), "*"
        )
        for name, key in JOIN_KEYS.items()
    )


def staging_type_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the staging rows to the ERP schema and list the columns that failed to cast.

    One row per staging row. '12.0' and '0012' parse as 12. Decimal commas, units, 'NaN' and
    fractions in integer columns are not coerced: they become null and are listed in
    `failed_columns`. An empty cell becomes null and does not count as a failure.
    """
    return jobs.run_staging(spark, folder, create_work_folder(spark, "staging")).read(
        "products"
    )


def staging_failed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """List the staging cells that are not valid numbers, with their text and expected type.

    One row per cell, with the text exactly as entered so that its author can correct it.
    """
    return staging.failed_cells(read_table(spark, folder, "erp_staging"))


def staging_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the staging rows that share a product id and would cause join fan-out.

    Ids are compared after casting, so '12' and '12.0' collide. Every row of a duplicated id is
    listed; `conflicting` distinguishes rows with different values from exact duplicates.
    """
    return staging.find_duplicate_keys(read_table(spark, folder, "erp_staging"))


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all readable landed workbooks into one typed table, without applying corrections.

    One row per file and non-empty sheet row, traceable through `file_id` and `sheet_row`. Columns
    are matched by header. Unreadable files are skipped without failing the run.
    """
    return jobs.run_workbooks(
        spark, folder, create_work_folder(spark, "workbooks")
    ).read("products")


def workbook_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each landed workbook is readable and has the columns of the ERP extract.

    One row per file, with a `verdict` of 'ok', 'missing_columns' or 'unreadable'. Extra columns
    are reported but allowed.
    """
    return check_workbook_schemas(
        scan_workbooks(read_table(spark, folder, "erp_workbooks"))
    ).drop("problem")


def new_products_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Report the intake outcome of each row in the landed workbooks and staging sheets.

    The `outcome` is the first that applies: 'bad_file', 'no_id', 'known' (already in the ERP),
    'conflict' (same id, different values) or 'copy' (duplicate of an earlier row). Other rows are
    enriched and validated like catalog rows, giving 'block', 'alert' or 'ok'. The last two are
    added to the catalog, once per id.
    """
    delivery = jobs.run_new_products(
        spark, folder, create_work_folder(spark, "new-products")
    )
    return (
        delivery.read("admitted").unionByName(delivery.read("refused")).drop("offered")
    )

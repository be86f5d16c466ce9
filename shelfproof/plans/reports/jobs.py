"""Monthly analysis job. The catalog is materialized once and shared by all reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfproof.functions.numeric import sum_or_zero
from shelfproof.operators.reshape import explode_rows, union_all
from shelfproof.operators.reuse import materialize
from shelfproof.plans.catalog import quality, reconciliation
from shelfproof.plans.catalog.build import build_correction_log, read_extracts
from shelfproof.plans.catalog.journal import CheckedBuild
from shelfproof.plans.detection import benchmark, price_rule
from shelfproof.plans.detection.injection import DRAWS
from shelfproof.plans.reports import margins, overview, prices, revenue, stock
from shelfproof.session import run_concurrently
from shelfproof.settings import DEFAULT_ASSUMPTIONS, Assumptions
from shelfproof.sinks.deliveries import Delivery, publish
from shelfproof.storage import Folder, tidy_up_after

Report = Callable[[DataFrame], DataFrame]

# Reports that depend only on the catalog, keyed by the name of the equivalent standalone query.
CATALOG_REPORTS: dict[str, Report] = {
    "join_coverage_funnel": reconciliation.coverage_funnel,
    "price_normality_diagnostic": prices.moments,
    "price_histogram": prices.histogram,
    "price_qq_points": prices.qq_points,
    "price_rule_suspects": price_rule.suspects,
    "revenue_vat_bridge": revenue.vat_bridge,
    "revenue_pareto_curve": revenue.pareto_curve,
    "revenue_concentration": revenue.core_size,
    "revenue_lorenz_grid": revenue.lorenz_grid,
    "stock_rotation_comparison": stock.rotation_comparison,
    "stock_rotation_histogram": stock.rotation_histogram,
    "dormant_stock": stock.dormant,
    "top_overstock": stock.costliest_overstock,
    "margin_definitions": margins.definitions,
    "family_markup_comparison": margins.family_comparison,
    "family_weighted_markup": margins.family_weighted,
    "kpi_correlations": overview.correlations,
    "sold_at_loss": quality.losses_let_through,
    "kpi_restatement": overview.restatement,
}
APPENDIX_REPORTS: dict[str, Report] = {
    "catalog_numeric_summary": overview.numeric_summary,
    "catalog_control_tiers": quality.control_tiers,
    "top_revenue_products": partial(revenue.best_sellers, measure="ca_ht"),
    "top_unit_products": partial(revenue.best_sellers, measure="total_sales"),
    "stock_valuation": stock.valuation,
    "slowest_rotation": stock.slowest,
}

# Run metadata and cover page tables, which do not count as reports.
AUXILIARY_TABLES = ("journal", "headlines")

_SEEDED_REPORTS = ("detector_benchmark", "detector_recall_by_type")


@tidy_up_after()
def run_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    draws: int = DRAWS,
    appendix: bool = False,
) -> Delivery:
    """Build all management report tables from the same catalog and publish them as one delivery.

    Quarantined products and conflicting SKUs do not fail the run; they are counted in `journal`.
    """
    extracts = read_extracts(spark, input_folder)
    build = CheckedBuild(extracts, assumptions)
    catalog = materialize(build.catalog)
    journal = build.journal()
    validation = quality.validate_catalog(catalog)
    quarantined = materialize(
        quality.quarantine_worklist(quality.quarantine(validation))
    )

    reports = CATALOG_REPORTS | (APPENDIX_REPORTS if appendix else {})
    reports["price_coherence_bands"] = partial(
        price_rule.coherence_bands, assumptions=assumptions
    )
    run_detectors = partial(
        benchmark.run_detectors, catalog, draws, assumptions=assumptions
    )
    shared_steps = {
        "tally": lambda: materialize(run_detectors()),
        "replay": partial(quality.replay_faulty_months, catalog),
        "quarantined": quarantined.count,
        "conflicting_skus": build.shop.conflicting_skus().count,
    }
    results = run_concurrently(
        spark, shared_steps | {n: partial(r, catalog) for n, r in reports.items()}
    )
    counts = {
        name: lit(results[name]).cast("long")
        for name in ("quarantined", "conflicting_skus")
    }
    ranking = benchmark.ranking(benchmark.draw_metrics(results["tally"]))
    tables = {name: results[name] for name in reports} | {
        "erp_corrections_register": build_correction_log(extracts.products),
        "web_export_waterfall": reconciliation.export_waterfall(extracts.posts),
        "detector_benchmark": ranking.drop("accepted"),
        "detector_recall_by_type": benchmark.recall_by_type(results["tally"]),
        "kpi_correlations": results["kpi_correlations"].drop("pair_no"),
        "kpi_correlation_gaps": overview.correlation_gaps(results["kpi_correlations"]),
        "catalog_quarantine": quarantined,
        "faulty_formula_replay": results["replay"].drop("message", "faulty_conforms"),
        "headlines": overview.with_labels(results["kpi_restatement"]),
        "journal": journal.withColumns(
            counts | {"conforms": counts["quarantined"] == 0}
        ),
    }
    return publish(spark, output_folder, tables)


def compute_control_totals(delivery: Delivery) -> DataFrame:
    """Compute row count, non-null count and sum of absolute values per report and numeric column."""

    def compute_table_totals(name: str) -> DataFrame:
        table = delivery.read(name)
        is_deterministic = lit(name not in _SEEDED_REPORTS)
        abs_totals = {
            column: when(
                is_deterministic, sum_or_zero(F.abs(col(column).cast("double")))
            )
            for column, dtype in table.dtypes
            if dtype in ("int", "bigint", "double")
        }
        rows = (
            (name, column, count("*"), count(column), abs_totals[column])
            for column in abs_totals
        )
        return table.agg(
            explode_rows(
                ["table_name", "column_name", "row_count", "filled", "abs_total"], rows
            )
        )

    return union_all(
        compute_table_totals(name)
        for name in delivery.table_names()
        if name not in AUXILIARY_TABLES
    )

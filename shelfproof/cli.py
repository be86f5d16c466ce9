"""Command-line interface. Run with `python -m shelfproof COMMAND ...` or `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from shelfproof.operators.joins import CardinalityError
from shelfproof.operators.validation import ALERT, BLOCK, ValidationError
from shelfproof.plans.catalog import jobs as catalog_jobs
from shelfproof.plans.catalog.quality import catalog_rules
from shelfproof.plans.detection import jobs as detection_jobs
from shelfproof.plans.feeds import jobs as feed_jobs
from shelfproof.plans.intake import jobs as intake_jobs
from shelfproof.plans.reports import jobs as report_jobs
from shelfproof.registry import get_named_queries, register_views
from shelfproof.session import build_session
from shelfproof.settings import Assumptions, FeedPolicy, OutlierLimits, ParameterError
from shelfproof.sinks.deliveries import get_current_delivery, publish, publish_csv
from shelfproof.streaming import anomalies, feeds, live_catalog, updates

JOBS: dict[str, Callable] = {
    "workbooks": intake_jobs.run_workbooks,
    "staging": intake_jobs.run_staging,
    "new-products": intake_jobs.run_new_products,
    "build": catalog_jobs.run_build,
    "register": catalog_jobs.run_register,
    "quarantine": catalog_jobs.run_quarantine,
    "publish": catalog_jobs.run_publication,
    "legacy-export": catalog_jobs.run_legacy_export,
    "reports": report_jobs.run_reports,
    "benchmark": detection_jobs.run_benchmark,
    "parse-pages": feed_jobs.run_parsing,
    "write-digests": feed_jobs.run_digests,
    "merge-seen-links": feed_jobs.run_seen_links_merge,
    "watch": feeds.run_digest,
    "stream-links": feeds.run_new_links,
    "stream-corrections": updates.run_corrections,
    "stream-quarantine": updates.run_quarantine,
    "stream-alerts": updates.run_daily_alerts,
    "stream-catalog": live_catalog.run_upsert,
    "stream-scores": anomalies.run_scoring,
}

# Each of these parameters becomes a CLI option for any job that has it in its signature.
_FLAG_OPTIONS = {
    "strict": "stop if the shop's posts disagree on any sku",
    "allow_quarantine": "publish although some rows are blocked",
    "appendix": "deliver the further reports too",
    "loose_files": "read the .xlsx files of the input folder",
}
_INT_OPTIONS = {
    "draws": "number of draws of planted errors",
    "errors": "errors planted per draw",
    "limit": "number of links to remember",
    "files_per_batch": "most files to take in one micro-batch",
}
_CONFIG_OPTIONS = {"assumptions": Assumptions, "limits": OutlierLimits}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for a validation failure, 2 for a usage error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (CardinalityError, ValidationError) as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return 1
    except (FileNotFoundError, ParameterError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfproof")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable, *positional_args: str
    ):
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(doc_source).replace("%", "%%"),
            description=doc_source.__doc__,
        )
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    add_command("list", _list_queries, _list_queries)
    query_parser = add_command("query", _run_query, _run_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("input_folder")
    query_parser.add_argument("output_folder", nargs="?")
    add_command("describe", _describe_query, _describe_query).add_argument(
        "name", choices=get_named_queries(), metavar="name"
    )
    add_command("sql", _run_sql, _run_sql, "input_folder", "statement")
    add_command("to-csv", _export_csv, _export_csv, "delivery_folder", "output_folder")
    preview_parser = add_command(
        "preview", _preview_job, feeds.preview_digest, "input_folder", "output_folder"
    )
    _add_options(preview_parser, feeds.preview_digest)
    for name, job in JOBS.items():
        _add_options(
            add_command(name, _run_job, job, "input_folder", "output_folder"), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        flag = _to_cli_flag(name)
        default = parameter.default
        if name in _FLAG_OPTIONS:
            action = argparse.BooleanOptionalAction
            parser.add_argument(
                flag, action=action, default=default, help=_FLAG_OPTIONS[name]
            )
        elif name in _INT_OPTIONS:
            parser.add_argument(
                flag, type=int, default=default, help=_INT_OPTIONS[name]
            )
        elif name in _CONFIG_OPTIONS:
            for field in fields(_CONFIG_OPTIONS[name]):
                parser.add_argument(
                    _to_cli_flag(field.name), type=float, default=field.default
                )
        elif name == "policy":
            parser.add_argument(
                "--days", type=int, default=default.window_days, help="window"
            )
            parser.add_argument(
                "--summary-length", type=int, default=default.summary_length
            )
            parser.add_argument(
                "--salvage", action="store_true", help="use damaged pages too"
            )
        elif name == "rules":
            parser.add_argument(
                "--suspect-prices", choices=(ALERT, BLOCK), default=ALERT
            )


def _run_job(options: argparse.Namespace):
    cli_args = vars(options)
    job_kwargs = {
        name: cli_args[name]
        for name in (*_FLAG_OPTIONS, *_INT_OPTIONS)
        if name in cli_args
    }
    for name in (
        _CONFIG_OPTIONS.keys() & inspect.signature(options.job).parameters.keys()
    ):
        job_kwargs[name] = _CONFIG_OPTIONS[name](
            *(cli_args[f.name] for f in fields(_CONFIG_OPTIONS[name]))
        )
    if "days" in cli_args:
        job_kwargs["policy"] = FeedPolicy(
            options.days, salvage=options.salvage, summary_length=options.summary_length
        )
    if "suspect_prices" in cli_args:
        job_kwargs["rules"] = catalog_rules(options.suspect_prices)
    return options.job(
        _get_spark_session(), options.input_folder, options.output_folder, **job_kwargs
    )


def _preview_job(options: argparse.Namespace) -> None:
    for paragraph in _run_job(options).toLocalIterator():
        print(paragraph.text, end="\n\n")


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {_get_doc_summary(query)}")


def _describe_query(options: argparse.Namespace) -> None:
    """Explain what a named query returns."""
    print(inspect.getdoc(get_named_queries()[options.name]))


def _run_sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the input tables and `catalog` view and show the first rows."""
    spark = _get_spark_session()
    register_views(spark, options.input_folder)
    spark.sql(options.statement).show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    """Publish the result of a named query, or show its first rows if no output folder is given."""
    spark = _get_spark_session()
    result_df = get_named_queries()[options.name](spark, options.input_folder)
    if options.output_folder:
        publish(spark, options.output_folder, {options.name: result_df})
    else:
        result_df.show(truncate=False)


def _export_csv(options: argparse.Namespace) -> None:
    """Publish a CSV copy of a job's current delivery."""
    delivery = get_current_delivery(_get_spark_session(), options.delivery_folder)
    if delivery is None:
        raise FileNotFoundError(f"{options.delivery_folder} holds no delivery")
    publish_csv(delivery, options.output_folder)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")

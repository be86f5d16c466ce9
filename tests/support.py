"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from shelfproof.operators.reuse import create_literal_df
from shelfproof.registry import load_sql_statement
from shelfproof.sources.schemas import TABLE_SCHEMAS

# Force the query plans that large inputs would get, and use a non-UTC session time zone.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(folder: Path | str, **tables: Iterable[Mapping | Sequence]) -> str:
    """Append one Parquet file to each table. Rows are dicts or sequences in schema order."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table_path = Path(folder, f"{name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_path / f"{uuid.uuid4()}.parquet",
        )
    return str(folder)


def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(data: DataFrame | Iterable[dict], key: str) -> dict:
    """Return the rows indexed by `key`, asserting that the key is unique."""
    rows = collect_rows(data) if isinstance(data, DataFrame) else list(data)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable
) -> list:
    """Evaluate the expression on each row. Single-column rows may be passed as scalars."""
    records = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_literal_df(spark, records, schema).select(
        lit(expression).alias("value")
    )
    return [row["value"] for row in collect_rows(df)]


def run_sql_to_arrow(folder: str, name: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            table_path = Path(folder, f"{table}.parquet")
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(load_sql_statement(name)))


def run_sql_to_rows(folder: str, name: str) -> list[dict]:
    return run_sql_to_arrow(folder, name).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    values = [int(v.timestamp()) if isinstance(v, datetime) else v for v in values]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def disk_traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with `rows_shuffled` and `bytes_written` for the block's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = {}
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
    metrics["rows_shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["bytes_written"] = sum(stage.outputBytes() for stage in stages)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        row["count"] for row in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_workbook(rows: Iterable[Sequence]) -> bytes:
    """Build an .xlsx file of numbers and inline strings, omitting cells whose value is None."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return make_workbook_from_xml(
        "".join(
            render_row(row_number, row) for row_number, row in enumerate(rows, start=1)
        )
    )


def make_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an .xlsx file from the given `row` and `si` XML elements."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def render_relationships(**targets: str) -> str:
        elements = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets.items(), start=1)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{elements}</Relationships>'

    sheets = '<sheets><sheet name="erp" sheetId="1" r:id="rId1"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rel_namespace}">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            worksheet="/xl/sheets/erp.xml", sharedStrings="strings.xml"
        ),
        "xl/strings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/sheets/erp.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()

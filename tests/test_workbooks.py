"""Test Excel ingestion using synthetic workbooks, some of them deliberately corrupted."""

import csv
import html
import io
import re
import zipfile
from random import Random

import pytest
from shelfproof.plans.intake import jobs, queries
from shelfproof.sources.schemas import PRODUCT_COLUMNS
from shelfproof.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql_to_rows,
    table_rows,
    utc,
    make_workbook,
    make_workbook_from_xml,
    write_tables,
)

HEADER = list(PRODUCT_COLUMNS)
EMPTY_ROW = dict.fromkeys(HEADER)


def write_landing_workbook(folder, *contents):
    rows = [
        (file_id, "erp.xlsx", utc("2025-11-01"), content)
        for file_id, content in enumerate(contents)
    ]
    return write_tables(folder, erp_workbooks=rows)


def test_workbook_rows_round_trip(spark, tmp_path):
    rng, contents, expected = Random(1), [], []
    for file_id in range(30):
        header = rng.sample([*HEADER, "note"], rng.choice([5, 7]))
        rows = [header]
        for sheet_row in range(2, rng.randrange(2, 12)):
            values = (
                2**62 + sheet_row,
                1,
                -rng.random(),
                -3,
                " in <stock> ",
                1e-7,
                "x",
            )
            cells = dict(zip([*HEADER, "note"], values))
            cells = {name: cells[name] for name in header if rng.random() < 0.5}
            rows.append([cells.get(name) for name in header])
            if cells:
                cells.pop("note", None)
                expected.append(
                    {"file_id": file_id, "sheet_row": sheet_row, **EMPTY_ROW, **cells}
                )
        contents.append(make_workbook(rows))
    assert_same_rows(
        queries.workbook_ingest(spark, write_landing_workbook(tmp_path, *contents)),
        expected,
    )


def test_parses_cell_types(spark, tmp_path):
    shared_strings = (
        "<si><t>price</t></si><si><r><t>stock_</t></r><r><t>status</t></r><rPh><t>x</t></rPh></si>"
        "<si><t>stock_quantity</t></si><si><t> 1.5e1 </t></si>"
    )
    sheet_xml = """
        <row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AB1" t="s"><v>2</v></c></row>
        <row><c t="s"><v>3</v></c><c><v>7</v></c><c r="AB2" t="s"><v>3</v></c></row>
        <row r="5"><c r="A5" t="b"><v>1</v></c><c r="AB5"><v>2.5</v></c></row>
        <row><c t="e"><v>#REF!</v></c><c t="str"><f>A1</f><v>ok</v></c></row>
        <row r="9"><c r="A9" s="3"/><c r="B9"><v/></c></row>
    """
    df = queries.workbook_ingest(
        spark,
        write_landing_workbook(
            tmp_path, make_workbook_from_xml(sheet_xml, shared_strings)
        ),
    )
    actual = df.select("sheet_row", "price", "stock_status", "stock_quantity").collect()
    assert sorted(actual) == [
        (2, 15.0, "7", 15),
        (5, None, None, None),
        (6, None, "ok", None),
    ]


def test_schema_check_classifies_workbooks(spark, tmp_path):
    valid = make_workbook([[*reversed(HEADER), "note", "by"], [1], [], [None, 2]])
    truncated_sheet = make_workbook_from_xml(
        '<row r="1"/><row r="2"><c r="A2"><v>1</v></c></row><row'
    )
    unreadable = [None, b"", b"product_id;price", valid[:-40], truncated_sheet]
    folder = write_landing_workbook(
        tmp_path,
        valid,
        make_workbook([["Price", *HEADER[3:]]]),
        make_workbook([]),
        *unreadable,
    )
    results = collect_by_key(queries.workbook_schema_check(spark, folder), "file_id")
    assert [tuple(results[file_id].values())[2:] for file_id in sorted(results)] == [
        ("ok", "", "note,by", 2),
        ("missing_columns", "product_id,onsale_web,price", "Price", 0),
        ("missing_columns", ",".join(HEADER), "", 0),
        *[("unreadable", None, None, None)] * len(unreadable),
    ]
    assert {
        row["file_id"] for row in collect_rows(queries.workbook_ingest(spark, folder))
    } == {0}


def test_ingested_row_count_matches_schema_check(spark, sample_folder):
    files = collect_rows(queries.workbook_schema_check(spark, sample_folder))
    expected_count = sum(file["data_rows"] or 0 for file in files)
    assert queries.workbook_ingest(spark, sample_folder).count() == expected_count > 0


def test_ingest_matches_regex_reference_parser(spark, larger_folder, tmp_path):
    def parse_cells(content):
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            xml = "".join(package.read(name).decode() for name in package.namelist())
        shared_strings = re.findall(r"<si>(.*?)</si>", xml)
        for column, row, attrs, inner_xml in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', xml
        ):
            text = re.sub("<[^>]+>", "", inner_xml)
            text = (
                re.sub("<[^>]+>", "", shared_strings[int(text)])
                if 't="s"' in attrs
                else text
            )
            yield int(row), column, html.unescape(text)

    cells_by_row_id = {}
    for file in table_rows(larger_folder, "erp_workbooks"):
        if zipfile.is_zipfile(io.BytesIO(file["content"] or b"")):
            cells = list(parse_cells(file["content"]))
            header = {column: text for row, column, text in cells if row == 1}
            for row, column, text in cells[len(header) :]:
                cells_by_row_id.setdefault(file["file_id"] * 10_000 + row, {})[
                    header[column]
                ] = text
    staging_rows = [
        {"row_id": row_id, **cells} for row_id, cells in cells_by_row_id.items()
    ]
    expected = run_sql_to_rows(
        write_tables(tmp_path, erp_staging=staging_rows), "staging_type_coercion"
    )
    actual_df = queries.workbook_ingest(spark, larger_folder).selectExpr(
        "file_id * 10000 + sheet_row AS row_id", *HEADER
    )
    assert len(expected) > 1_000
    assert_same_rows(
        actual_df, [{name: row[name] for name in actual_df.columns} for row in expected]
    )


def test_ingests_directory_of_xlsx_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "late").mkdir(parents=True)
    (inbox / "late" / "new stock.xlsx").write_bytes(
        make_workbook([HEADER, [8, 1, 9.5]])
    )
    (inbox / "broken.xlsx").write_bytes(b"not a workbook")
    (inbox / "notes.txt").write_text("ignored")
    delivery = jobs.run_workbooks(spark, str(inbox), tmp_path / "out", loose_files=True)
    files = collect_by_key(delivery.read("files"), "file_name")
    assert {name: file["verdict"] for name, file in files.items()} == {
        "new stock.xlsx": "ok",
        "broken.xlsx": "unreadable",
    }
    (row,) = collect_rows(delivery.read("products"))
    assert (row["file_id"], row["product_id"]) == (
        files["new stock.xlsx"]["file_id"],
        8,
    )


def test_read_table_raises_on_unreadable_or_missing_extract(spark, tmp_path):
    (tmp_path / "web_links.xlsx").write_bytes(b"not a workbook")
    with pytest.raises(Exception, match="web_links.xlsx is unreadable"):
        read_table(spark, str(tmp_path), "web_links").count()
    with pytest.raises(FileNotFoundError, match="erp_products"):
        read_table(spark, str(tmp_path), "erp_products")

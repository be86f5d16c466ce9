"""Read .xlsx cells as strings, since Spark has no reader for the format. Spark casts them later."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield `(row number, {column number: text})` for each non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        sheet_part, shared_strings = _find_first_sheet(package)
        row_no = 0
        with package.open(sheet_part) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.rpartition("}")[2] != "row":
                    continue
                row_no = int(element.get("r", row_no + 1))
                cells = dict(_iter_cells(element, shared_strings))
                element.clear()
                if cells:
                    yield row_no, cells


def _find_first_sheet(package: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the first sheet's part name and the workbook's shared strings."""
    workbook_part = _read_relationships(package, "")["officeDocument"]
    parts = _read_relationships(package, workbook_part)
    sheet = ElementTree.fromstring(package.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (sheet_id,) = (
        value for name, value in sheet.attrib.items() if name.endswith("}id")
    )
    shared_strings = []
    if "sharedStrings" in parts:
        string_table = ElementTree.fromstring(package.read(parts["sharedStrings"]))
        shared_strings = [
            _extract_text(item) for item in string_table.iterfind("{*}si")
        ]
    return parts[sheet_id], shared_strings


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts that `part` references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    rels_xml = package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    parts = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _iter_cells(row: Element, shared_strings: list[str]) -> Iterator[tuple[int, str]]:
    namespace = row.tag.removesuffix("row")
    column_no = 0
    for cell in row.iter(f"{namespace}c"):
        column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
        cell_type = cell.get("t")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            yield from (
                (column_no, _extract_text(item)) for item in cell.iter(f"{namespace}is")
            )
        elif raw_value and cell_type == "s":
            yield column_no, shared_strings[int(raw_value)]
        elif raw_value and cell_type == "b":
            yield column_no, "TRUE" if raw_value == "1" else "FALSE"
        elif raw_value:
            yield column_no, raw_value


def _extract_text(item: Element) -> str:
    """Extract the plain or rich text of a string item, excluding phonetic hints."""
    return "".join(
        t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference (28 for 'AB7'), or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number

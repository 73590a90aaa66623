"""Builders for small .xlsx test files, and a slow but simple reference reader that shares no code with the library."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

from orderlake.schemas import BRONZE, COUNT, ORDER_COLUMNS, PRICE
from orderlake.sources.workbooks import MISSING_MARKERS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

BUILT_IN_DATE, CUSTOM_DATE, DAYS_LABEL = 1, 2, 3
_STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


@dataclass(frozen=True)
class Cell:
    """A worksheet cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def number(value: str, style: int = 0) -> Cell:
    """Build a numeric cell."""
    return Cell(f's="{style}"', f"<v>{value}</v>")


def _build_cell_xml(value, column: int, row: int) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        value = Cell(
            't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
        )
    elif not isinstance(value, Cell):
        value = number(str(value))
    column_ref = ("" if column < 26 else chr(64 + column // 26)) + chr(65 + column % 26)
    return f'<c r="{column_ref}{row}" {value.attributes}>{value.content}</c>'


def build_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Build worksheet XML from rows of strings, numbers and ``Cell`` objects. ``None`` omits the cell."""
    body = "".join(
        f'<row r="{row}">{"".join(_build_cell_xml(value, column, row) for column, value in enumerate(values))}</row>'
        for row, values in enumerate(rows, 1)
        if values
    )
    return (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
    )


def build_xlsx_package(
    first_sheet_xml: str, shared: Sequence[str] = (), from_1904: bool = False
) -> bytes:
    """Build a workbook whose first sheet is deliberately stored in ``sheet2.xml``, with dummy data in ``sheet1.xml``."""

    def build_relationships_xml(**targets: tuple[str, str]) -> str:
        relationships = [
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        ]
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            notes=("worksheet", "worksheets/sheet1.xml"),
            orders=("worksheet", "/xl/worksheets/sheet2.xml"),
            styles=("styles", "styles.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Orders" sheetId="2" r:id="orders"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
            "</sheets></workbook>"
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
        "xl/worksheets/sheet1.xml": build_sheet_xml([["note"], ["not an order"]]),
        "xl/worksheets/sheet2.xml": first_sheet_xml,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(
    *lines: Mapping, headers: Sequence[str] = ORDER_COLUMNS, **options
) -> bytes:
    """Build a workbook of order lines with ``headers`` as the header row."""
    rows = [
        [line.get(header.strip().lower().replace(" ", "_")) for header in headers]
        for line in lines
    ]
    return build_xlsx_package(build_sheet_xml([headers, *rows]), **options)


def make_upload_row(
    workbook_id: int, content: bytes, bucket: str = "east", day: int = 1
) -> tuple:
    """Build a row for the upload table."""
    return (
        workbook_id,
        bucket,
        f"orders-{workbook_id}.xlsx",
        datetime(2025, 1, day),
        content,
    )


def decode_workbook_reference(content: bytes) -> tuple[str, list[dict]]:
    """Decode a workbook and return its status and Bronze rows."""
    try:
        grid = _read_cell_grid(zipfile.ZipFile(io.BytesIO(content)))
    except zipfile.BadZipFile:
        return "unreadable", []
    headers = grid.pop(1, {})
    column_names = {
        column_ref: text.strip().lower().replace(" ", "_")
        for column_ref, text in headers.items()
        if text.strip()
    }
    if len(set(column_names.values())) < len(column_names):
        return "duplicate_header", []
    if not set(ORDER_COLUMNS) <= set(column_names.values()):
        return "missing_columns", []
    rows = []
    for sheet_row, cells in grid.items():
        values = {
            column_names[column_ref]: text
            for column_ref, text in cells.items()
            if column_ref in column_names and text not in MISSING_MARKERS
        }
        extra_cells = sorted(
            f"{name}={text}"
            for name, text in values.items()
            if name not in ORDER_COLUMNS
        )
        typed_values = {
            field.name: _cast_cell_value(values.get(field.name), field.dataType)
            for field in BRONZE
        }
        if values:
            rows.append(
                {"sheet_row": sheet_row, **typed_values, "extra_cells": extra_cells}
            )
    return "loadable", rows


def _cast_cell_value(text: str | None, data_type):
    if text is None or data_type not in (COUNT, PRICE):
        return text
    if not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return None
    if data_type == PRICE:
        return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return int(Decimal(text)) if Decimal(text) % 1 == 0 else None


def _read_cell_grid(archive: zipfile.ZipFile) -> dict[int, dict[str, str]]:
    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (relationship,) = [
        relationship
        for relationship in relationships
        if relationship.getAttribute("Id") == sheet_rel_id
    ]
    from_1904 = (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    grid = {}
    for cell in find_elements(
        "xl/" + relationship.getAttribute("Target").removeprefix("/xl/"), "c"
    ):
        column_ref, row = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        text = extract_text(cell, "v") + extract_text(cell, "t")
        if cell_type == "s":
            text = shared_strings[int(text)]
        elif (
            text
            and not cell_type
            and cell.getAttribute("s") in (str(BUILT_IN_DATE), str(CUSTOM_DATE))
        ):
            text = str(
                epoch + timedelta(seconds=int(Decimal(text) * 86400 + Decimal("0.5")))
            )
        grid.setdefault(int(row), {})[column_ref] = "" if cell_type == "e" else text
    return grid

"""Parse the bytes of an .xlsx file into rows of cell text.

This module is pickled by value and sent to executors, so it imports only the standard library.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Cell storage types.
TEXT_CELL, NUMBER_CELL, DATE_CELL = "t", "n", "d"

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

# OOXML escape sequences for UTF-16 code units that XML cannot preserve, such as a carriage return.
_ESCAPES = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")

_MAX_SHEET_COLUMNS = 16_384
_CHUNK_BYTES = 1 << 16

SheetRow = tuple[int, dict[int, tuple[str, str]]]


def read_first_sheet(content: bytes) -> Iterator[SheetRow]:
    """Yield ``(row number, {column index: (text, kind)})`` for the first sheet, skipping blank and error cells.

    Raises if the file is corrupt or not a workbook, possibly after yielding some rows.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_related_parts(archive, "").values())["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        namespace = workbook.tag.removesuffix("workbook")
        relationships = _related_parts(archive, workbook_part)
        parts = dict(relationships.values())
        sheet = workbook.find(f"{namespace}sheets/{namespace}sheet")
        _, sheet_part = relationships[
            next(value for name, value in sheet.items() if name.endswith("}id"))
        ]
        _verify_checksums(
            archive, set(archive.namelist()) - {sheet_part, parts.get("sharedStrings")}
        )

        string_items = _iter_children(
            archive, parts.get("sharedStrings"), f"{namespace}sst"
        )
        strings = [_extract_text(item, namespace) for item in string_items]
        date_styles = _date_styles(archive, parts.get("styles"), namespace)
        properties = workbook.find(f"{namespace}workbookPr")
        from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        rows = _iter_children(
            archive, sheet_part, f"{namespace}worksheet/{namespace}sheetData"
        )
        yield from _parse_rows(rows, namespace, strings, date_styles, from_1904)


def _parse_rows(
    rows: Iterator[Element],
    namespace: str,
    strings: list[str],
    date_styles: set[str],
    from_1904: bool,
) -> Iterator[SheetRow]:
    value_tag = f"{namespace}v"
    index_cache = {}
    row_number = 0
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        column = -1
        cells = {}
        for cell in row:
            letters = cell.get("r", "").rstrip(digits)
            if letters not in index_cache:
                index_cache[letters] = _column_index(letters)
            column = index_cache[letters] if letters else column + 1
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                cells[column] = (
                    "".join(_extract_text(item, namespace) for item in cell),
                    TEXT_CELL,
                )
            elif not raw_value or cell_type == "e":
                continue
            elif cell_type == "s":
                cells[column] = (strings[int(raw_value)], TEXT_CELL)
            elif cell_type == "d":
                cells[column] = _parse_iso_date(raw_value)
            elif cell_type != "n":
                cells[column] = (_unescape(raw_value), TEXT_CELL)
            elif cell.get("s", "0") in date_styles:
                cells[column] = _parse_serial_date(raw_value, from_1904)
            else:
                cells[column] = (raw_value, NUMBER_CELL)
        yield row_number, cells


def _verify_checksums(archive: zipfile.ZipFile, parts: set[str]) -> None:
    """Read each part to EOF so that ``zipfile`` verifies its checksum."""
    for part in parts:
        with archive.open(part) as stream:
            while stream.read(_CHUNK_BYTES):
                pass


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as ``{relationship ID: (type, path in the archive)}``."""
    directory, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): (
            rel.get("Type").rpartition("/")[2],
            posixpath.normpath(posixpath.join(directory, rel.get("Target"))).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str | None, path: str
) -> Iterator[Element]:
    """Stream the children of the element at ``path``. Each chunk's last child is deferred, as it may be incomplete."""
    if part is None:
        return
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.findall(path):
        yield from parent


def _extract_text(item: Element, namespace: str) -> str:
    """Return the plain or rich text of a string item, excluding phonetic guides."""
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    def decode_escapes(match: re.Match) -> str:
        return bytes.fromhex(match[0].replace("_x", "").replace("_", "")).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPES.sub(decode_escapes, text) if "_x" in text else text


def _date_styles(
    archive: zipfile.ZipFile, part: str | None, namespace: str
) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    if part is None:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind(f"{namespace}numFmts/{namespace}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date[int(custom_format.get("numFmtId"))] = not set("dmyhs").isdisjoint(
            placeholders
        )
    format_ids = [
        int(style.get("numFmtId", 0))
        for style in styles.iterfind(f"{namespace}cellXfs/{namespace}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    if index > _MAX_SHEET_COLUMNS:
        raise ValueError(f"Column {letters} lies beyond the width of a sheet")
    return index - 1


def _parse_iso_date(raw_value: str) -> tuple[str, str]:
    """Normalize an ISO 8601 value to the common date cell format. Unparseable values are returned as text."""
    try:
        timestamp = datetime.fromisoformat(raw_value.removesuffix("Z")) + timedelta(
            milliseconds=500
        )
    except (OverflowError, ValueError):
        return raw_value, TEXT_CELL
    return timestamp.replace(tzinfo=None).isoformat(" ", "seconds"), DATE_CELL


def _parse_serial_date(serial: str, from_1904: bool) -> tuple[str, str]:
    """Convert a serial date to a timestamp, rounded to the second. Accounts for Excel's 1900 leap year bug."""
    days = float(serial)
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(
            " "
        ), DATE_CELL
    except (OverflowError, ValueError):
        return serial, NUMBER_CELL

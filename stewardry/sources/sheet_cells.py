"""Parse cell values from a block of sheet XML. Runs inside Spark tasks, once per block."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from xml.etree import ElementTree

import pyarrow as pa

# Parsing replaces a block's `xml` and `shared` strings with `header` and `rows`, or a `reason`.
SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "block": pa.int32(),
        "xml": pa.string(),
        "shared": pa.map_(pa.int32(), pa.string()),
        "header": pa.list_(pa.string()),
        "rows": pa.list_(pa.list_(pa.string())),
        "reason": pa.string(),
    }
)

# OOXML escape for a control character, or for the underscore of literal text resembling an escape.
_ESCAPE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def extract_text(parent: ElementTree.Element) -> str:
    """Extract the text of a cell or shared string, ignoring formulas and phonetic hints."""
    text = ""
    for element in parent:
        tag = element.tag.rpartition("}")[2]
        if tag in ("v", "t") and element.text:
            text += _ESCAPE.sub(lambda match: chr(int(match[1], 16)), element.text)
        elif tag in ("is", "r"):
            text += extract_text(element)
    return text


def _parse_column_number(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"no such column: {letters}")
    return reduce(lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0)


def _parse_cells(
    row: ElementTree.Element, shared: Mapping[int, str]
) -> list[str | None]:
    """Return a row's values through its last non-empty cell; missing and empty cells are None."""
    cells: dict[int, str] = {}
    column_number = 0
    for cell in row:
        column_number = (
            _parse_column_number(cell.get("r", "").rstrip("0123456789"))
            or column_number + 1
        )
        if text := extract_text(cell):
            cell_type = cell.get("t")
            if cell_type == "s":
                text = shared[int(text)]
            elif cell_type == "b":
                text = "true" if text in ("1", "true") else "false"
            cells[column_number] = text
    return [cells.get(index + 1) or None for index in range(max(cells, default=0))]


def unreadable(error: Exception) -> dict:
    """Build an error block with the rejection reason for an unreadable workbook."""
    return {"reason": f"unreadable workbook: {type(error).__name__}: {error}"}


def parse_block(xml: str, shared: Mapping[int, str]) -> dict:
    """Return the block's header and non-empty rows, or a rejection reason if parsing fails."""
    try:
        rows = [
            _parse_cells(row, shared)
            for row in ElementTree.fromstring(xml).iterfind(".//{*}row")
        ]
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        return unreadable(error)
    return {
        "header": rows[0] if rows else [],
        "rows": [row for row in rows[1:] if any(row)],
    }


def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each block and yield it as a single-row Arrow batch."""
    for batch in batches:
        for index in range(len(batch)):
            (block,) = batch.slice(index, 1).to_pylist()
            block |= parse_block(block.pop("xml"), dict(block.pop("shared")))
            yield pa.RecordBatch.from_pylist([block], SCHEMA)

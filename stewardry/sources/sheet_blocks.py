"""Split a workbook's first sheet into blocks. Runs inside Spark tasks, once per file.

An .xlsx file is a zip archive of XML parts (ECMA-376), which Spark cannot read natively. Each
block can be parsed independently: it contains the sheet XML through the header row, a range of
data rows, the closing tags, and the shared strings that the rows may reference.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from xml.etree import ElementTree
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

from stewardry.sources.sheet_cells import SCHEMA, parse_block, extract_text, unreadable

# Approximate number of XML characters per block.
BLOCK_SIZE = 1 << 20

# Also matches comments, CDATA sections and processing instructions to skip row-like text in them.
_ROW_END = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:]]>|\Z)|\?.*?(?:\?>|\Z)"
    r"|(?P<row>/(?:\w+:)?row\s*>|(?:\w+:)?row\b[^>]*/>))",
    re.DOTALL,
)
_INTEGER_VALUE = re.compile(r"<(?:\w+:)?v\b[^>]*>\s*(\d{1,9})")

_READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both id and type."""
    folder, name = posixpath.split(part_path)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    paths = {}
    for rel in relationships:
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.get("Type", ""))] = path
    return paths


def _find_first_sheet(archive: ZipFile) -> tuple[str, list[str]]:
    """Return the first sheet's path in the archive and the workbook's shared strings."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    part_paths = _read_relationships(archive, workbook_path)
    sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = [value for name, value in sheet.attrib.items() if name.endswith("}id")][0]
    shared = []
    if part_paths.get("sharedStrings") in archive.namelist():
        for _, element in ElementTree.iterparse(
            archive.open(part_paths["sharedStrings"])
        ):
            if element.tag.endswith("si"):
                shared.append(extract_text(element))
                element.clear()
    return part_paths[rel_id], shared


def _find_row_end(xml: str, min_length: int) -> int | None:
    """Return the end offset of the first row that extends past `min_length` characters, if any."""
    row_ends = (match.end() for match in _ROW_END.finditer(xml) if match["row"])
    return next((end for end in row_ends if end > min_length), None)


def _iter_xml_chunks(archive: ZipFile, sheet_path: str) -> Iterator[str]:
    """Yield the sheet XML through the header row, then the rest split at row boundaries."""
    with archive.open(sheet_path) as stream:
        is_utf16 = stream.peek(2).startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
        reader = io.TextIOWrapper(
            stream, "utf-16" if is_utf16 else "utf-8-sig", newline=""
        )
        buffer, min_length = "", 0
        while text := reader.read(BLOCK_SIZE):
            buffer += text
            while len(buffer) > min_length and (
                end := _find_row_end(buffer, min_length)
            ):
                yield buffer[:end]
                buffer, min_length = buffer[end:], BLOCK_SIZE
        yield from [buffer] if min_length else [buffer, ""]


def _get_referenced_strings(xml: str, shared: list[str]) -> dict[int, str]:
    indices = map(int, set(_INTEGER_VALUE.findall(xml)))
    return {index: shared[index] for index in indices if index < len(shared)}


def _build_closing_tags(header: str) -> str:
    """Build closing tags for the elements that are still open after the header row."""
    parser, open_tags = expat.ParserCreate(), []
    parser.StartElementHandler = lambda tag, _: open_tags.append(tag)
    parser.EndElementHandler = lambda _: open_tags.pop()
    parser.Parse(header)
    return "".join(f"</{tag}>" for tag in reversed(open_tags))


def _iter_blocks(content: bytes) -> Iterator[dict]:
    try:
        archive = ZipFile(io.BytesIO(content))
        sheet_path, shared = _find_first_sheet(archive)
        chunks = _iter_xml_chunks(archive, sheet_path)
        header = next(chunks)
        for block_index, (chunk, next_chunk) in enumerate(
            pairwise(chain(chunks, [None]))
        ):
            xml = (
                header
                + chunk
                + ("" if next_chunk is None else _build_closing_tags(header))
            )
            block = {"xml": xml, "shared": _get_referenced_strings(xml, shared)}
            yield block if block_index else parse_block(**block)
    except _READ_ERRORS as error:
        yield unreadable(error)


def cut_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each file into blocks, parsing the first immediately since most files have only one."""
    for batch in batches:
        for file_name, content in zip(batch["source_file"], batch["content"]):
            for block_index, block in enumerate(_iter_blocks(content.as_py())):
                block |= {"source_file": file_name.as_py(), "block": block_index}
                yield pa.RecordBatch.from_pylist([block], SCHEMA)

"""Source table builders. All names, text and corrupt files here are synthetic test data."""

import csv
import io
import json
import os
import random
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from stewardry.rules import GOVERNANCE_FIELDS
from stewardry.schema import RECORD_FIELDS

# Daylight saving time starts in New York two days later, at 07:00 UTC (02:00 local is skipped).
START = datetime(2026, 3, 6, 7, tzinfo=timezone.utc)

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_RECORD = dict.fromkeys(RECORD_FIELDS, _TEXT)
SCHEMAS = {
    "raw_metadata": _RECORD,
    "metadata_updates": {
        "update_id": pa.int64(),
        "changed_at": _INSTANT,
        "received_at": _INSTANT,
        "is_deleted": pa.bool_(),
        **_RECORD,
    },
    "landing_files": {
        "source_file": _TEXT,
        "modified_at": _INSTANT,
        "content": pa.binary(),
    },
    "ingestion_log": {
        "record_count": pa.int64(),
        "ingested_at": _INSTANT,
        "source_file": _TEXT,
    },
    "table_lookups": {
        "lookup_id": pa.int64(),
        "asked_at": _INSTANT,
        "table_ref": _TEXT,
    },
    "rule_sets": {
        "rule_set_id": pa.int64(),
        "rule_set_name": _TEXT,
        "scored_fields": pa.list_(_TEXT),
        "high_min": pa.float64(),
        "medium_min": pa.float64(),
    },
    "questions": {
        "question_id": pa.int64(),
        "conversation_id": pa.int64(),
        "turn": pa.int32(),
        "question": _TEXT,
    },
    "question_terms": {"phrase": _TEXT, "role": _TEXT, "meaning": _TEXT},
}


def make_record(record_id=1, **fields):
    """A fully documented column of the table crm.sales.core.orders, but for the given fields."""
    return {
        **dict.fromkeys(RECORD_FIELDS),
        "column_id": f"C{record_id}",
        "column_name": f"column_{record_id}",
        "column_desc": "A column.",
        "security_classification": "Internal",
        "pii_flag": "false",
        "term_subdomain": "Ordering",
        "data_steward": "Team A",
        "table_id": f"T{record_id}",
        "table_name": "orders",
        "table_desc": "A table.",
        "schema_name": "core",
        "database_name": "sales",
        "system_name": "crm",
        "certification_level": "Certified",
        **fields,
    }


def update(update_id, hours, values, is_deleted=False, late_by=0):
    """Build an edit made `hours` after `START` and received `late_by` seconds later."""
    changed_at = START + timedelta(hours=hours)
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(seconds=late_by),
        "is_deleted": is_deleted,
        **values,
    }


def make_upload(file_name, content, minutes=0):
    return {
        "source_file": file_name,
        "modified_at": START + timedelta(minutes=minutes),
        "content": content,
    }


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def to_dataframe(spark, table_name, rows):
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def append_source_file(folder, table_name, rows):
    """Append one file to a source table; streams read the files in the order they were added."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), path)
    os.utime(path, (START.timestamp() + part_index,) * 2)


def write_sources(folder, **tables):
    """Write all source tables; those not provided are empty."""
    for table_name in SCHEMAS:
        append_source_file(folder, table_name, tables.get(table_name, ()))
    return str(folder)


def csv_file(records, fields=RECORD_FIELDS):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [fields, *([row.get(field) for field in fields] for row in records)]
    )
    return buffer.getvalue().encode()


def json_file(records):
    return "".join(
        json.dumps(row, ensure_ascii=False) + "\n" for row in records
    ).encode()


def inline_cell(text, place=""):
    address = f' r="{place}"' if place else ""
    escaped = escape(text or "", {"\r": "&#13;"})
    return f'<c{address} t="inlineStr"><is><t>{escaped}</t></is></c>'


def build_workbook(sheet_rows, shared_strings=(), encoding="utf-8"):
    """Build an .xlsx file from each row's cell XML. The first sheet is stored in sheet2.xml."""
    base_uri = "http://schemas.openxmlformats.org"
    main_ns = f"{base_uri}/spreadsheetml/2006/main"
    document_rels_ns = f"{base_uri}/officeDocument/2006/relationships"
    package_rels_ns = f"{base_uri}/package/2006/relationships"

    def build_relationships_xml(*targets):
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{document_rels_ns}/{kind}" Target="{target}"/>'
            for index, (kind, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{package_rels_ns}">{entries}</Relationships>'

    def build_sheet_xml(rows):
        body = "".join(f"<row>{cells}</row>" if cells else "<row/>" for cells in rows)
        return f'<worksheet xmlns="{main_ns}"><sheetData>{body}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{main_ns}" xmlns:r="{document_rels_ns}"><sheets>'
            '<sheet name="columns" r:id="r1"/><sheet name="notes" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>',
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            [inline_cell("column_id"), inline_cell("a note")]
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(sheet_rows).encode(encoding),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook_file(records, fields=RECORD_FIELDS):
    rows = [fields, *([row.get(field) for field in fields] for row in records)]
    return build_workbook("".join(map(inline_cell, row)) for row in rows)


def _make_edge_case_record(rng):
    def pick_or_blank(*values):
        return rng.choice([None, "", "  ", *values, *values])

    record_id = rng.randrange(260)
    fields = {
        "column_id": rng.choice(
            [f"C{record_id}"] * 12 + [f" C{record_id}", "C0", "", None]
        ),
        "table_id": rng.choice(
            [f"T{record_id}"] * 12 + [f"T{record_id} ", "T0", " ", None]
        ),
        "column_name": pick_or_blank(
            "id", "ID", " name", "名前", "\U0001f600", "～", "email"
        ),
        "column_desc": pick_or_blank(
            "text", "\t", 'a "quote", a \\ and a\nbreak', "x", "y"
        ),
        "term_name": pick_or_blank("Customer", "customer", "Order"),
        "term_description": pick_or_blank("meaning"),
        "security_classification": pick_or_blank(
            " highly  CONFIDENTIAL ", "élevé", "PII-restricted"
        ),
        "critical_data_element_flag": pick_or_blank("Y", "1", "no", "1.0"),
        "pii_flag": pick_or_blank(" TRUE ", "yes\t", "f", "N/A", " true", "0"),
        "term_subdomain": pick_or_blank("Identity", "identity", " "),
        "data_steward": pick_or_blank("Team A", " Team A", "team a", "Équipe B"),
        "table_desc": pick_or_blank("one", "two"),
        "table_owner_in_source": pick_or_blank("svc_1", "svc_2"),
        "location": pick_or_blank("/lake/_unassigned", f"/lake/{rng.randrange(300)}"),
        "total_record_count": pick_or_blank(
            "0", "+12", "-1", "12.0", "1e3", str(2**63), "400"
        ),
        "invalid_record_count": pick_or_blank("0", " 3 ", "-2", "n/a", "٣"),
        "tag_name": pick_or_blank("domain", "Domain", "source"),
        "tag_value": pick_or_blank("finance", "Finance", "\U0001f600", "～"),
        "certification_level": pick_or_blank("certified", "UNCERTIFIED", "Draft "),
        **{
            f"{level}_id": pick_or_blank("1", "2", " 2")
            for level in ("system", "database", "schema")
        },
    }
    if rng.random() < 0.65:
        fields |= {
            "system_name": rng.choice(["crm", "crm", "crm.sales", None]),
            "database_name": rng.choice(
                ["sales", "sales.sales", "unknown_database", "", None]
            ),
            "schema_name": rng.choice(["core", " core", "Core", None]),
            "table_name": rng.choice(
                ["transactions", "orders", "crm.sales.core.orders", "", None]
            ),
        }
    return make_record(record_id, **fields)


def _make_moved_table_chain():
    """Yield records for a chain of table copies, each sharing a location with the next.

    Only the first copy has a data steward.
    """
    for step in range(7):
        for index, name in enumerate(("a", "b", "c")):
            yield make_record(
                1000 + 3 * step + index,
                column_name=name,
                table_name=f"moved_{step}",
                database_name="archive",
                location=f"/moved/{step + (index == 0)}",
                data_steward="Team Z" if step == 0 else None,
            )


def make_edge_case_tables(seed=7):
    """Build skewed sources: one table has a third of the records, one column a third of the edits."""
    rng = random.Random(seed)
    raw = [_make_edge_case_record(rng) for _ in range(450)] + list(
        _make_moved_table_chain()
    )
    edits = [
        update(
            update_id,
            rng.choice([0, 0, 1, 23, 24, 24.5, 47, 48, 48.001, 71, 71.5, 72, 300]),
            _make_edge_case_record(rng) | (hot_key if rng.random() < 0.35 else {}),
            is_deleted=rng.random() < 0.2,
            late_by=rng.choice([-5, 0, 3600, 3600.5, 400_000]),
        )
        for update_id, hot_key in enumerate(
            [{"table_id": "T7", "column_id": "C7"}] * 240
        )
    ]
    edits += rng.sample(edits, 25)
    rng.shuffle(edits)
    table_refs = [
        None,
        "",
        " orders ",
        "ORDERS",
        "crm.sales.core.orders",
        "crm.unknown_database.core",
    ]
    return {
        "raw_metadata": raw + rng.sample(raw, 30),
        "metadata_updates": edits,
        "landing_files": [
            make_upload("first sheet.XLSX", workbook_file(raw[:150])),
            make_upload("second.csv", csv_file(raw[120:300], RECORD_FIELDS[::-1])),
            make_upload("third.JsonL", json_file(raw[280:])),
            make_upload("notes.txt", csv_file([make_record(9999)])),
            *(make_upload(f"empty {i}.csv", b"", minutes=i % 3) for i in range(8)),
        ],
        "ingestion_log": [
            {
                "record_count": rng.randrange(3),
                "ingested_at": START - timedelta(days=rng.randrange(12)),
                "source_file": rng.choice("aAb"),
            }
            for _ in range(70)
        ],
        "table_lookups": [
            {"lookup_id": lookup_id, "asked_at": START, "table_ref": table_ref}
            for lookup_id, table_ref in enumerate(
                table_refs * 2 + ["transactions"] * 12
            )
        ],
        "rule_sets": [
            dict(zip(SCHEMAS["rule_sets"], (rule_set_id, None, *settings)))
            for rule_set_id, settings in enumerate(
                [
                    (list(GOVERNANCE_FIELDS), 90.0, 50.0),
                    (
                        ["pii_flag", "table_name", "total_record_count", "pii_flag"],
                        66.67,
                        66.67,
                    ),
                    (["data_steward", None, "Location"], 100.0, 0.0),
                    (["no_such_field"], 90.0, 50.0),
                    ([], 90.0, 50.0),
                ]
            )
        ],
    }

"""Tests for parsing uploaded files. The corrupt files are synthetic test data."""

import csv
import io
import json
import random
import zipfile
from collections import Counter
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stewardry.plans import ingest
from stewardry.schema import RECORD_FIELDS
from stewardry.sources import landing, records, sheet_blocks
from stewardry.sources.warehouse import Warehouse
from tests import catalogs
from tests.catalogs import (
    to_dataframe,
    inline_cell,
    make_record,
    make_upload,
    build_workbook,
    write_sources,
)
from tests.support import assert_same_rows, collect_rows, session_settings

WRITERS = {
    "xlsx": catalogs.workbook_file,
    "csv": catalogs.csv_file,
    "jsonl": catalogs.json_file,
}
TEXTS = [
    '"',
    '""',
    "a,b",
    'say "x", \\',
    " pad ",
    "l1\nl2",
    "l1\r\nl2",
    "\r",
    "N/A",
    "名\x85 😀",
]


def parse(spark, name, content):
    """Return the non-null fields of each accepted record, and the sorted rejection reasons."""
    parsed = landing.read_records(
        to_dataframe(spark, "landing_files", [make_upload(name, content)])
    )
    rows = collect_rows(parsed)
    accepted = [
        {field: row[field] for field in RECORD_FIELDS if row[field] is not None}
        for row in rows
        if not row["reason"]
    ]
    return accepted, sorted(row["reason"] for row in rows if row["reason"])


@pytest.mark.parametrize("ending", WRITERS)
def test_records_round_trip_unchanged(spark, ending):
    texts = [*TEXTS, 'long "text",\n' * 30_000]
    input_rows = [
        make_record(n, column_desc=text, certification_level=text)
        for n, text in enumerate(texts)
    ]
    input_rows += [input_rows[0], make_record(0, column_id=None)]
    files = to_dataframe(
        spark,
        "landing_files",
        [make_upload(f"a.{ending}", WRITERS[ending](input_rows))],
    )
    assert_same_rows(
        records.get_accepted_records(landing.read_records(files)).drop("source_file"),
        input_rows,
    )


def test_random_strings_and_field_orders_round_trip_in_every_format(spark):
    rng = random.Random(11)
    tokens = [
        *'",\n\r\t \\<>&{}[]:aé名😀\x85\u2028\ufeff',
        "\r\n",
        '""',
        "</row>",
        't="s"><v>9',
    ]
    files, expected = [], []
    for number, extension in enumerate(list(WRITERS) * 20):
        fields = rng.sample(RECORD_FIELDS, rng.randint(1, len(RECORD_FIELDS)))
        input_rows = [
            {
                field: "".join(rng.choices(tokens, k=rng.randint(1, 6)))
                for field in fields
            }
            for _ in range(rng.randrange(12))
        ]
        name = f"{number}.{extension}"
        header_args = () if extension == "jsonl" else (fields,)
        files.append(make_upload(name, WRITERS[extension](input_rows, *header_args)))
        expected += [
            {"source_file": name, **dict.fromkeys(RECORD_FIELDS), **row}
            for row in input_rows
        ]
    parsed = landing.read_records(to_dataframe(spark, "landing_files", files))
    assert_same_rows(records.get_accepted_records(parsed), expected)


def test_randomly_corrupted_files_do_not_fail_load_or_affect_valid_files(spark):
    rng = random.Random(5)
    input_rows = [
        make_record(number, column_desc=text) for number, text in enumerate(TEXTS)
    ]
    files = [
        make_upload(f"sound.{extension}", write(input_rows))
        for extension, write in WRITERS.items()
    ]
    for number, valid_file in enumerate(files * 300):
        content = bytearray(valid_file["content"])
        start = rng.randrange(len(content))
        content[start : start + rng.choice([1, 1, 2, 40])] = rng.randbytes(
            rng.choice([1, 1, 2])
        )
        files.append(
            make_upload(f"{number} {valid_file['source_file']}", bytes(content))
        )
    parsed = records.get_accepted_records(
        landing.read_records(to_dataframe(spark, "landing_files", files))
    )
    row_counts = Counter(row["source_file"] for row in collect_rows(parsed))
    assert [row_counts[f"sound.{extension}"] for extension in WRITERS] == [
        len(input_rows)
    ] * len(WRITERS)


@pytest.mark.parametrize("ending", WRITERS)
def test_reads_extract_from_directory_of_part_files(spark, tmp_path, ending):
    input_rows = [
        make_record(number, column_desc=text) for number, text in enumerate(TEXTS)
    ]
    extract_dir = tmp_path / f"catalog.{ending}"
    extract_dir.mkdir()
    for part in (0, 1):
        (extract_dir / f"part-{part}").write_bytes(WRITERS[ending](input_rows[part::2]))
    assert_same_rows(landing.read_extract(spark, f"{extract_dir}/"), input_rows)


@pytest.mark.parametrize("ending", ["csv", "jsonl"])
def test_large_extract_splits_across_partitions_even_inside_quotes(
    spark, tmp_path, ending
):
    texts = [*TEXTS, "a,b\n\n" * 3000, '"\n",\n' * 2000]
    input_rows = [
        make_record(n, column_id=texts[n % 12], column_desc=texts[n % 11])
        for n in range(60)
    ]
    path = tmp_path / f"catalog.{ending}"
    path.write_bytes(b"\xef\xbb\xbf" + WRITERS[ending](input_rows))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        assert records.read_lines(spark, str(path)).rdd.getNumPartitions() > 20
        assert_same_rows(landing.read_extract(spark, path), input_rows)


def test_quote_inside_unquoted_extract_field_is_literal(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\ncolumn_id,table_id\n5" disk,T\n\r\n6" disk,"U\n""V"\nC,W'
    )
    ids = (
        landing.read_extract(spark, tmp_path / "a.csv")
        .select("column_id", "table_id")
        .collect()
    )
    assert sorted(ids) == [('5" disk', "T"), ('6" disk', 'U\n"V'), ("C", "W")]


def test_csv_fields_map_to_first_exact_header_match(spark):
    header = b'\xef\xbb\xbf\n"table_id",extra,column_id,table_id,Location\r\n'
    content = header + b'\r\nT,x,"",U,L\nT\ru,,C,,'
    accepted, reasons = parse(spark, "a.CSV", content)
    assert_same_rows(
        accepted, [{"table_id": "T"}, {"column_id": "C", "table_id": "T\ru"}]
    )
    assert reasons == []


def test_malformed_csv_records_are_rejected_individually(spark):
    lines = [
        b"column_id,table_id",
        b"short",
        b"a,b,c",
        b'"x"y,b',
        b"\xff,b",
        b'5" disk,T',
        b'C,"cut',
    ]
    accepted, reasons = parse(spark, "a.csv", b"\n".join(lines))
    assert accepted == [{"column_id": '5" disk', "table_id": "T"}]
    assert Counter(reasons) == {
        "too few fields": 1,
        "too many fields": 1,
        "invalid quoting": 2,
        "invalid encoding": 1,
    }


def test_json_values_are_read_as_strings(spark):
    line = b'{"column_id":"","pii_flag":true,"total_record_count":-99999999999999999999,"x":[{}]}'
    accepted, reasons = parse(
        spark, "a.jsonl", line + b'\r\n \n{"Column_id":"C","table_id":null}'
    )
    expected = {
        "column_id": "",
        "pii_flag": "true",
        "total_record_count": "-99999999999999999999",
    }
    assert_same_rows(accepted, [expected, {}])
    assert reasons == []


def test_json_line_must_be_exactly_one_object(spark):
    malformed_lines = [
        *(
            b'{"column_id":"C"' + suffix
            for suffix in (b"", b"} x", b"}{}", b"},{}", b"}]", b"}}", b",}")
        ),
        *(
            b'[{"column_id":"C"}]',
            b"[]",
            b"null",
            b"12",
            b"prose",
            b"{'column_id':'C'}",
        ),
        b'{"column_id":"\xff"}',
    ]
    accepted, reasons = parse(
        spark, "a.jsonl", b"\n".join([*malformed_lines, b'{"column_id":"sound"}'])
    )
    assert accepted == [{"column_id": "sound"}]
    assert len(reasons) == len(malformed_lines)


def test_all_workbook_cell_types_are_read_as_strings(spark):
    header = (
        "pii_flag",
        "total_record_count",
        "column_name",
        "extra",
        "pii_flag",
        "column_desc",
    )
    shared_strings = [
        "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>",
        "<si><t/></si>",
    ]
    rows = [
        "".join(map(inline_cell, header)) + inline_cell("table_id", "AB1"),
        '<c t="b"><v>1</v></c><c><v>12</v></c><c t="s"><v>0</v></c>'
        + inline_cell("no", "E2"),
        "",
        '<c r="A4"/><c r="C4" t="s"><v>1</v></c>',
        '<c r="F5" t="str"><f>A1</f><v>a_x000D_b</v></c>' + inline_cell("T", "AB5"),
        inline_cell("only an unknown field", "D6"),
    ]
    accepted, reasons = parse(spark, "a.xlsx", build_workbook(rows, shared_strings))
    first_record = {
        "column_name": "rich text",
        "pii_flag": "true",
        "total_record_count": "12",
    }
    assert_same_rows(
        accepted, [first_record, {"column_desc": "a\rb", "table_id": "T"}, {}]
    )
    assert reasons == []


def shared_cell(index):
    return f'<c t="s"><v>{index}</v></c>'


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_large_workbook_is_parsed_in_parallel(spark, monkeypatch, encoding):
    monkeypatch.setattr(sheet_blocks, "BLOCK_SIZE", 500)
    ids = [f"名{number}" for number in range(300)]
    shared_strings = [f"<si><t>{text}</t></si>" for text in (*ids, "")]
    cdata_cell = (
        '<c t="inlineStr"><is><t><![CDATA[' + "</row>" * 200 + "]]></t></is></c>"
    )
    rows = [
        inline_cell("column_id") + "<!-- </row> -->" + inline_cell("table_id"),
        cdata_cell,
        *(shared_cell(index) + shared_cell(len(ids)) for index in range(len(ids))),
    ]
    uploads = [make_upload("a.xlsx", build_workbook(rows, shared_strings, encoding))]
    first_batch, *remaining_batches = sheet_blocks.cut_files(
        catalogs.to_arrow_table("landing_files", uploads).to_batches()
    )
    assert first_batch["xml"].null_count == 1 and len(remaining_batches) > 20
    files = to_dataframe(spark, "landing_files", uploads)
    parsed = (
        landing.read_records(files).withColumn("task", F.spark_partition_id()).collect()
    )
    assert sorted(row.column_id for row in parsed) == sorted([*ids, "</row>" * 200])
    assert {(row.table_id, row.reason) for row in parsed} == {(None, None)}
    assert len({row.task for row in parsed}) > 4


def test_empty_first_row_is_treated_as_empty_header(spark):
    assert parse(spark, "a.xlsx", build_workbook(["", inline_cell("column_id")])) == (
        [{}],
        [],
    )
    assert parse(spark, "a.xlsx", build_workbook([])) == ([], [])


@pytest.mark.parametrize(
    "content",
    [
        b"",
        catalogs.workbook_file([make_record()])[:-40],
        build_workbook([inline_cell("column_id"), *[inline_cell("C")] * 50_000, "<c>"]),
        build_workbook(
            [inline_cell("column_id"), *[inline_cell("C")] * 50_000, shared_cell(7)]
        ),
        build_workbook([inline_cell("column_id"), inline_cell("C", "ZZZZZZ2")]),
        build_workbook(
            [
                inline_cell("column_id"),
                *[inline_cell("C")] * 50_000,
                inline_cell("C", "ZZZZ9"),
            ]
        ),
    ],
    ids=[
        "empty",
        "cut off",
        "broken at its end",
        "missing shared text",
        "no such column",
        "late address",
    ],
)
def test_unreadable_workbook_yields_one_rejection_and_no_rows_or_header(spark, content):
    accepted, (reason,) = parse(spark, "a.xlsx", content)
    assert accepted == []
    assert reason.startswith("unreadable workbook")
    files = to_dataframe(spark, "landing_files", [make_upload("a.xlsx", content)])
    assert landing.read_headers(files).collect() == [("a.xlsx", None)]


def _csv_records(content):
    header, *rows = [
        *filter(None, csv.reader(io.StringIO(content.decode("utf-8-sig"), "")))
    ] or [[]]
    for row in rows:
        if len(row) == len(header):
            yield {
                name: cell or None for name, cell in reversed(list(zip(header, row)))
            }


def _workbook_records(content):
    def extract_text(element, tag):
        return "".join(node.text or "" for node in element.iterfind(f".//{{*}}{tag}"))

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return
    shared_strings, sheet = (
        ElementTree.fromstring(archive.read(f"xl/{part}.xml"))
        for part in ("sharedStrings", "worksheets/sheet1")
    )
    values_by_type = {
        "s": [extract_text(item, "t") for item in shared_strings],
        "b": ["false", "true"],
    }

    def decode_cell(cell):
        raw_value = extract_text(cell, "v") + extract_text(cell, "t")
        return (
            values_by_type[cell.get("t")][int(raw_value)]
            if cell.get("t") in values_by_type
            else raw_value
        )

    header, *rows = (
        {cell.get("r").rstrip("0123456789"): decode_cell(cell) for cell in row}
        for row in sheet.iterfind(".//{*}row")
    )
    for row in rows:
        if any(row.values()):
            yield {
                name: row.get(column_ref) or None
                for column_ref, name in reversed(header.items())
            }


def _json_records(content):
    for line in content.split(b"\n"):
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield {
                k: v if v is None or isinstance(v, str) else json.dumps(v)
                for k, v in value.items()
            }


@pytest.mark.parametrize(
    ("job", "ending", "read"),
    [
        (ingest.bronze_ingest_workbooks, ".xlsx", _workbook_records),
        (ingest.bronze_ingest_csv, ".csv", _csv_records),
        (ingest.bronze_ingest_json, ".jsonl", _json_records),
    ],
)
def test_sample_file_ingestion_matches_standard_library_parsers(
    spark, data_dir, job, ending, read
):
    source_dir = data_dir / "sf0.1"
    expected = [
        {
            "source_file": file["source_file"],
            **{field: row.get(field) for field in RECORD_FIELDS},
        }
        for file in pq.read_table(source_dir / "landing_files.parquet").to_pylist()
        if file["source_file"].lower().endswith(ending)
        for row in read(file["content"])
    ]
    assert expected
    assert_same_rows(job(spark, str(source_dir)), expected)


def test_load_overwrites_bronze_quarantines_rejects_and_logs_each_file(spark, tmp_path):
    files = [
        make_upload("a.xlsx", catalogs.workbook_file([make_record(1), make_record(2)])),
        make_upload("broken.xlsx", b"not a workbook"),
        make_upload("other.csv", catalogs.csv_file([make_record(3)])),
    ]
    sources = write_sources(tmp_path / "in", landing_files=files)
    for _ in range(2):
        assert (
            ingest.bronze_ingest_workbooks(spark, sources, root=tmp_path).count() == 2
        )
    warehouse = Warehouse.open(spark, root=tmp_path)
    log = warehouse.log.read().collect()
    assert Counter((row.source_file, row.record_count) for row in log) == {
        ("a.xlsx", 2): 2,
        ("broken.xlsx", 0): 2,
    }
    assert len({row.ingested_at for row in log}) == 2
    quarantined = warehouse.rejected_uploads.read().collect()
    assert [row.source_file for row in quarantined] == ["broken.xlsx"]


def test_gold_is_empty_without_uploads(spark, empty):
    assert ingest.landing_to_gold(spark, empty).isEmpty()


def test_landing_directory_is_read_like_landing_table(spark, tmp_path):
    (tmp_path / "landing_files").mkdir()
    (tmp_path / "landing_files" / "export (1) 100%.csv").write_bytes(
        catalogs.csv_file([make_record()])
    )
    loaded = ingest.bronze_ingest_csv(spark, str(tmp_path))
    assert_same_rows(loaded, [{"source_file": "export (1) 100%.csv", **make_record()}])


def test_header_drift_is_reported_per_file_and_field(spark, tmp_path):
    header = ["column_id", "table_id", "", "Column_Name", "table_id", "Column_Name"]
    files = [
        make_upload("a.csv", catalogs.csv_file([], header)),
        make_upload("a.xlsx", catalogs.workbook_file([], header)),
        make_upload("empty.csv", b""),
        make_upload("broken.xlsx", build_workbook([inline_cell("column_id"), "<c>"])),
        make_upload("a.jsonl", b"{}"),
    ]
    rows = ingest.bronze_schema_check(
        spark, write_sources(tmp_path, landing_files=files)
    ).collect()
    assert Counter(row.source_file for row in rows) == {
        "a.csv": 27,
        "a.xlsx": 27,
        "empty.csv": 26,
        "broken.xlsx": 26,
    }
    assert Counter(row[1:] for row in rows if row.status != "missing") == {
        ("column_id", 1, 1, "ok"): 2,
        ("table_id", 11, 2, "moved"): 2,
        ("Column_Name", None, 4, "unexpected"): 2,
    }


def test_extract_schema_is_compared_with_declared_schema(spark, tmp_path):
    extract_df = spark.sql(
        "SELECT 'C' AS column_id, true AS pii_flag, 1 AS `extra.field`"
    )
    extract_df.write.parquet(str(tmp_path / "raw_metadata.parquet"))
    rows = {
        row[0]: row[1:]
        for row in ingest.extract_schema_check(spark, str(tmp_path)).collect()
    }
    assert len(rows) == 27
    assert rows["column_id"] == ("string", "string", 1, True)
    assert rows["pii_flag"] == ("string", "boolean", 1, False)
    assert rows["table_id"] == ("string", None, 0, False)
    assert rows["extra.field"] == (None, "int", 1, False)

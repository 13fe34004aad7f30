"""Tests for CSV parsing and bronze ingestion. All malformed records are synthetic."""

from __future__ import annotations

import csv
import random

import pytest

from assayer.functions.parsing import NULL_TOKENS
from assayer.plans import bronze
from assayer.queries import ingest
from assayer.sources.csv_files import CsvRecords, MissingFieldError, read_csv
from assayer.sources.landing import find_schema_violations, unpack_source
from assayer.sources.scratch import make_unique_name
from assayer.standards.catalog import STANDARD_FIELDS
from tests.comparing import assert_matches_sql, to_multiset, collect_by_key, values
from tests.rows import make_df

LAYOUT = {"id": "bigint", "note": "string", "price": "double"}


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(*lines: str, line_end: str = "\n") -> str:
        path = tmp_path / "export.csv"
        path.write_text(line_end.join(lines) + line_end, encoding="utf-8", newline="")
        return str(path)

    return write_csv


def make_landing_df(*record_texts: str):
    rows = [
        ("f.csv", record_no, "items", text)
        for record_no, text in enumerate(record_texts)
    ]
    return make_df(
        rows,
        "file_name string, record_no bigint, source_name string, record_text string",
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    alphabet = 'ab ,"\n\r\t\\#é\U0001f600'
    texts = ("".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(600))
    rows = list(zip(texts, texts, texts)) + [("x" * 200_000, '",' * 50_000, "z")]
    with open(tmp_path / "texts.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("a", "b", "c"), *rows])
    assert to_multiset(
        read_csv(spark, str(tmp_path), dict.fromkeys("abc", "string"))
    ) == to_multiset(rows)


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_pads_short_records_and_rejects_long_records(
    spark, csv_file, multi_line, line_end
):
    lines = ["id,note,price", '1,"a,b,c"', "", "2,b,1.5,", "3,c,2,x,y", "4,d,3"]
    path = csv_file(*lines, line_end=line_end)
    records = CsvRecords.read(spark.read, path, LAYOUT, multi_line=multi_line)
    assert to_multiset(records.accepted(LAYOUT)) == to_multiset(
        [(1, "a,b,c", None), (4, "d", 3.0)]
    )
    assert records.accepted(LAYOUT).count() == 2
    rejected = collect_by_key(records.rejected(), "record_text", "field_count")
    assert rejected == {"2,b,1.5,": 4, "3,c,2,x,y": 5}


def test_detects_malformed_records_across_buffer_boundaries(spark, csv_file):
    rng = random.Random(9)
    notes = [",\n" * rng.randrange(1, 300) for _ in range(20_000)] + [
        "é," * 1_200_000
    ] * 2
    lines = [f'{i},"{note}"' + ",1,extra" * (i % 2) for i, note in enumerate(notes)]
    padded_lines = (line + "\n" * rng.randrange(3) for line in lines)
    records = CsvRecords.read(
        spark.read, csv_file("id,note,price", *padded_lines), LAYOUT
    )
    assert values(records.accepted(LAYOUT), "note") == notes[::2]
    assert values(records.rejected(), "record_text") == lines[1::2]


def test_very_wide_record_does_not_fail_load(spark, csv_file):
    lines = ["id,note,price", "," * 49_999, "1,a,2"]
    records = CsvRecords.read(spark.read, csv_file(*lines), LAYOUT)
    assert values(records.accepted(LAYOUT), "id") == [1]
    assert values(records.rejected(), "field_count") == [50_000]
    violations_df = find_schema_violations(make_landing_df(*lines), {"items": LAYOUT})
    assert values(violations_df, "problem") == ["too_many_fields"]


def test_null_tokens_match_whole_field_only(spark, csv_file):
    fields = [*NULL_TOKENS, '"NA"', '""', " NA", "Null"]
    df = read_csv(
        spark, csv_file("id,note,price", *(f"1,{f},1" for f in fields)), LAYOUT
    )
    assert values(df, "note") == [None] * (len(fields) - 2) + [" NA", "Null"]


def test_null_tokens_can_be_disabled_for_country_codes(spark, csv_file):
    df = read_csv(spark, csv_file("country", "NA"), null_tokens=())
    assert values(df, "country") == ["NA"]


def test_unparseable_values_become_null(spark, csv_file, either_sql_mode):
    lines = [" +7 ,, -1e2 ", "1.5,,1d", '9223372036854775808,,"19,90"', "\t1,,inf"]
    df = read_csv(spark, csv_file("id,note,price", *lines), LAYOUT)
    assert to_multiset(df) == to_multiset(
        [(7, None, -100.0)] + [(None, None, None)] * 3
    )


def test_infers_type_only_if_all_accepted_values_parse(spark, csv_file):
    path = csv_file(
        "whole,huge,flag,day,mixed,blank",
        " 1,1,TRUE,2024-01-01,1,",
        "NA,9223372036854775808, false,2024-01-02,free,null",
        "rejected,rejected,rejected,rejected,rejected,1,extra",
    )
    inferred_types = [data_type for _, data_type in read_csv(spark, path).dtypes]
    assert inferred_types == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    ]


def test_inferred_products_schema_matches_declared_types(spark, medium_dir):
    products_df = ingest.csv_ingest(spark, medium_dir)
    assert_matches_sql(products_df, ingest.bronze_table_sql("products"), medium_dir)


def test_reload_is_idempotent_for_rows_and_rejects(lakehouse, csv_file):
    path = csv_file("id,note,price", "1,a,2", "1,a,2", '2,"b\nc",3,4')
    for _ in range(2):
        bronze.load_bronze(lakehouse, {"items": path}, {"items": LAYOUT})
        assert to_multiset(lakehouse.bronze.read("bronze_items")) == to_multiset(
            [(1, "a", 2.0)] * 2
        )
        (rejected_row,) = lakehouse.audit.read("bronze_items_rejects").collect()
        assert (
            rejected_row.record_text == '2,"b\nc",3,4'
            and rejected_row.file_path.endswith("export.csv")
        )


def test_missing_standard_field_leaves_published_table_unchanged(lakehouse, csv_file):
    fields = ["comment", *reversed(STANDARD_FIELDS)]
    bronze.standardize_catalog(lakehouse, csv_file(",".join(fields), "hello,draft"))
    fields.remove("data_steward")
    with pytest.raises(ValueError, match="data_steward"):
        bronze.standardize_catalog(
            lakehouse, csv_file(",".join(fields), "hello,retired")
        )

    assert values(lakehouse.bronze.read("column_metadata"), "certification_level") == [
        "draft"
    ]
    schema_report = collect_by_key(
        lakehouse.audit.read("table_metadata_schema"), "column_name", "data_type"
    )
    assert list(schema_report) == fields and schema_report["column_id"] == "bigint"


def test_resolves_columns_from_each_file_header(lakehouse, tmp_path):
    files = {
        "a [1] {x}%20.csv": '\ufeff"price",zone, ID ,\n1.5,7,1\n1,2,3,4\n',
        "b*.csv": "\nid,note,extra,note\n2,first,true,second\n",
        "empty.csv": "",
    }
    (tmp_path / "items").mkdir()
    for name, content in files.items():
        (tmp_path / "items" / name).write_text(content, encoding="utf-8")
    paths = {"items": str(tmp_path / "items")}
    schemas = {"items": LAYOUT}

    sources = bronze.read_by_header(lakehouse.spark, paths, {"items": ["id"]}, schemas)
    bronze.load_sources(lakehouse, sources, schemas)
    bronze_df = lakehouse.bronze.read("bronze_items")
    assert bronze_df.columns == [*LAYOUT, "extra", "field_4", "zone"]
    expected = [(1, None, 1.5, None, None, 7), (2, "first", None, True, "second", None)]
    assert to_multiset(bronze_df) == to_multiset(expected)
    assert values(lakehouse.audit.read("bronze_items_rejects"), "record_text") == [
        "1,2,3,4"
    ]
    with pytest.raises(MissingFieldError, match=r"b\*\.csv lacks the field\(s\) price"):
        bronze.read_by_header(
            lakehouse.spark, paths, {"items": ["id", "price"]}, schemas
        )


def test_ingest_queries_resolve_columns_from_source_header(spark, tmp_path):
    def write_snapshot(source: str, *files: tuple[str, ...]) -> str:
        rows = [
            (f"{n}.csv", i, source, text)
            for n, lines in enumerate(files)
            for i, text in enumerate(lines)
        ]
        snapshot_dir = tmp_path / make_unique_name("snapshot")
        make_df(rows, make_landing_df().schema.toDDL()).write.parquet(
            str(snapshot_dir / "landing_records.parquet")
        )
        return str(snapshot_dir)

    reordered_files = ("category,product_name,colour", "toys,kite,red"), (
        "product_name",
        "ball",
    )
    products_df = ingest.csv_ingest(spark, write_snapshot("products", *reordered_files))
    selected_df = products_df.select("product_name", "category", "colour")
    assert to_multiset(selected_df) == to_multiset(
        [("kite", "toys", "red"), ("ball", None, None)]
    )

    extra_field_dir = write_snapshot(
        "metadata", (",".join(["remark", *reversed(STANDARD_FIELDS)]), "hi,draft")
    )
    assert values(ingest.table_metadata(spark, extra_field_dir), "remark") == ["hi"]
    assert ingest.metadata_standardize(spark, extra_field_dir).first() == (
        *[None] * 25,
        "draft",
    )

    partial_fields = [name for name in STANDARD_FIELDS if name != "column_desc"]
    missing_field_dir = write_snapshot(
        "metadata", (",".join(STANDARD_FIELDS),), (",".join(partial_fields), "1,a,Term")
    )
    assert values(ingest.table_metadata(spark, missing_field_dir), "term_name") == [
        "Term"
    ]
    with pytest.raises(MissingFieldError, match="column_desc"):
        ingest.metadata_standardize(spark, missing_field_dir)


def test_unpack_writes_header_per_file_and_isolates_unclosed_quotes(spark, tmp_path):
    record_texts = [
        "wrong header",
        '0,"never closed',
        *(f"{i},ok,1" for i in range(1, 40)),
    ]
    unpack_source(
        make_landing_df(*record_texts).repartition(4),
        "items",
        LAYOUT,
        str(tmp_path / "items"),
    )
    df = read_csv(spark, str(tmp_path / "items"), LAYOUT)
    assert collect_by_key(df, "id", "note") == {
        0: "never closed",
        **dict.fromkeys(range(1, 40), "ok"),
    }


def test_schema_violations_report_record_position(spark):
    records = [
        "1,a,2",
        "x,a,y,extra",
        " x ",
        "",
        'NA,a,"1,5"',
        f"{2**63},a,2",
        f"{2**63 - 1},a,2",
    ]
    landing_df = make_landing_df("id,Note,price", *records)
    assert to_multiset(
        find_schema_violations(landing_df, {"items": LAYOUT}).drop("file_name")
    ) == to_multiset(
        [
            (0, "bad_header", None, None),
            (2, "too_many_fields", None, None),
            (3, "too_few_fields", None, None),
            (3, "bad_value", "id", " x "),
            (5, "bad_value", "price", "1,5"),
            (6, "bad_value", "id", str(2**63)),
        ]
    )

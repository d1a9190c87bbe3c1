import csv
import logging
import random
import re
from collections import Counter, defaultdict

import pytest

from profilelens.jobs import intake
from profilelens.plans import export as queries
from profilelens.plans.inputs import QueryInputs
from profilelens.sources.export import (
    COLUMNS,
    MODEL_COLUMNS,
    read_export,
    stream_export,
)
from profilelens.sources.records import read_records
from profilelens.sources.tables import SCHEMAS, create_small_dataframe
from profilelens.streaming.labelling import append_trusted_records
from profilelens.streaming.sinks import Sink
from tests import plain
from tests.support import assert_rows, select_columns, read_rows, write_tables


def write_archived_files(tables, folder):
    """Reconstruct the original CSV files from the export_records table."""
    for row in sorted(
        read_rows(tables, "export_records"), key=lambda row: row["record_id"]
    ):
        with open(folder / row["file_name"], "ab") as file:
            file.write(row["raw_record"].encode() + b"\n")
    return str(folder)


@pytest.fixture
def split_into(setting):
    """Return a function that makes Spark read even tiny files as about n_blocks input splits."""

    def configure_splits(n_blocks):
        setting("spark.sql.files.openCostInBytes", "1")
        setting("spark.sql.files.minPartitionNum", n_blocks)

    return configure_splits


def test_permissive_read_matches_reference(spark, tables):
    assert_rows(
        queries.csv_read_permissive(spark, tables),
        select_columns(plain.export(tables), *COLUMNS),
    )


def test_drop_malformed_is_unaffected_by_column_pruning(spark, tables):
    rows = plain.export(tables, drop_malformed=True)
    result_df = queries.csv_read_drop_malformed(spark, tables)
    assert_rows(result_df, select_columns(rows, *MODEL_COLUMNS))
    assert_rows(result_df.select("unit_id"), select_columns(rows, "unit_id"))
    assert result_df.count() == len(rows)


def test_fuzzed_records_match_reference_parser(spark, tmp_path):
    # Synthetic records, intentionally malformed.
    rng = random.Random(5)
    tokens = [
        "",
        " ",
        "a",
        "1",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\0",
        "\ufeff",
    ]

    def generate_field():
        value = "".join(rng.choices(tokens, k=rng.randrange(4)))
        needs_quotes = any(char in value for char in '",\r\n')
        is_quoted = rng.random() < (0.99 if needs_quotes else 0.3)
        return '"' + value.replace('"', '""') + '"' if is_quoted else value

    field_counts = rng.choices([1, 11, 12, 12, 13], k=4000)
    raw_records = [
        ",".join(generate_field() for _ in range(n_fields)) for n_fields in field_counts
    ]
    records = [
        {"record_id": i, "file_name": "a", "raw_record": raw}
        for i, raw in enumerate(raw_records)
    ]
    tables = write_tables(tmp_path, export_records=records)
    assert_rows(
        queries.csv_read_permissive(spark, tables),
        select_columns(plain.export(tables), *COLUMNS),
    )
    well_formed = select_columns(
        plain.export(tables, drop_malformed=True), *MODEL_COLUMNS
    )
    assert_rows(queries.csv_read_drop_malformed(spark, tables), well_formed)
    reasons = [
        (row["record_id"], get_quarantine_reason(row["fields"]))
        for row in plain.read_csv_records(tables)
    ]
    quarantine_df = queries.csv_quarantine(spark, tables).select("record_id", "reason")
    assert_rows(
        quarantine_df, [(record_id, reason) for record_id, reason in reasons if reason]
    )


@pytest.mark.parametrize("drop_malformed", [False, True])
@pytest.mark.parametrize("block_bytes", ["20000", "1g"])
def test_read_export_is_independent_of_split_size(
    spark, sample, tmp_path, setting, block_bytes, drop_malformed
):
    setting("spark.sql.files.maxPartitionBytes", block_bytes)
    result_df = read_export(
        spark, write_archived_files(sample, tmp_path), drop_malformed
    )
    assert_rows(
        result_df, select_columns(plain.export(sample, drop_malformed), *COLUMNS)
    )


@pytest.mark.parametrize("n_blocks", [1, 6])
def test_malformed_records_do_not_affect_valid_rows_in_batch_or_stream(
    spark, tmp_path, split_into, n_blocks
):
    # Synthetic records. The intentionally malformed ones would otherwise be trusted.
    def make_record(unit_id, text):
        return f"{unit_id},,male,1,bio,2,,,,3,,{text}"

    texts = {n: "two\nlines" if n % 45 == 0 else "plain" for n in range(1, 102)}
    records = [
        make_record(n, f'"{text}"' if "\n" in text else text)
        for n, text in texts.items()
    ]
    for index, text in (
        (95, '"open to the end'),
        (44, 'stray"quote'),
        (20, '"a"b'),
        (1, '"open'),
    ):
        records[index:index] = [make_record(-1, text), plain.HEADER, "  "]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text("\n".join([plain.HEADER, *records]))

    split_into(n_blocks)
    path = str(tmp_path / "csv")
    streamed_df = append_trusted_records(
        stream_export(spark, path), Sink(str(tmp_path / "job"))
    )
    for result_df in (
        read_export(spark, path),
        intake.ingest_export(spark, path),
        streamed_df,
    ):
        assert_rows(result_df.select("unit_id", "text"), texts.items())


def assemble_records_brute_force(lines):
    """Yield each record as the shortest run of lines with valid quoting, or one line if none exists."""
    while lines:
        candidates = (
            "\n".join(lines[:n]).removesuffix("\r") for n in range(1, len(lines) + 1)
        )
        record = next(filter(plain.csv_fields, candidates), lines[0].removesuffix("\r"))
        yield record
        lines = lines[record.count("\n") + 1 :]


def test_fuzzed_quoting_across_small_blocks_matches_brute_force(
    spark, tmp_path, split_into
):
    # Synthetic lines, intentionally malformed.
    rng = random.Random(8)
    tokens = ['"', '"', '""', ",", ",", "a", "some words", "\r"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(300)]
    (tmp_path / "a.csv").write_bytes("".join(line + "\n" for line in lines).encode())
    split_into(40)
    records_df = read_records(spark, str(tmp_path)).select("record_id", "raw_record")
    assert_rows(records_df, enumerate(assemble_records_brute_force(lines), 1))


def test_columns_are_resolved_by_name(spark, tmp_path):
    header = ["extra.one", *reversed(plain.HEADER.split(",")), "extra two"]
    values = [
        "x",
        "a\npost",
        "FFF",
        "4",
        "me",
        "000",
        "",
        "3",
        "bio",
        "1",
        "male",
        "",
        "7",
        "y",
    ]
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
            [header, values, header, values[:12]]
        )
    result_df = read_export(spark, str(tmp_path), True)
    assert_rows(
        result_df, [(7, "male", 1.0, "a\npost", 4, "000", "FFF", "bio", 3, "me")]
    )


def test_missing_column_or_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(plain.HEADER.replace("fav_number", "likes"))
    with pytest.raises(ValueError, match="lacks fav_number"):
        read_export(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text(plain.HEADER)
    (tmp_path / "b.csv").write_text(",".join(reversed(plain.HEADER.split(","))))
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reassembles_records_across_block_boundaries(
    spark, tmp_path, split_into, line_end
):
    # Synthetic records; the one with a stray quote is intentionally malformed.
    records = ["a,b", '"x\n\n""y""\n",z', "", 'stray"quote,1', '"\n","\n"']
    records.append('1,"' + "line\n" * 40 + '"')
    (tmp_path / "a.csv").write_bytes(
        "".join(r + line_end for r in records * 3).encode()
    )
    split_into(48)
    records_df = read_records(spark, str(tmp_path)).select("record_id", "raw_record")
    assert_rows(records_df, enumerate(records * 3, 1))


def test_line_by_line_read_matches_spark_csv_reader(spark, sample, tmp_path):
    path = write_archived_files(sample, tmp_path)
    result_df = queries.csv_read_line_by_line(spark, sample)
    for mode, actual_df in (
        ("PERMISSIVE", result_df),
        ("DROPMALFORMED", result_df.filter("NOT is_malformed")),
    ):
        expected = spark.read.csv(path, header=True, mode=mode).collect()
        assert_rows(
            actual_df.select("gender", "text"),
            select_columns(expected, "gender", "text"),
        )
        assert actual_df.count() == len(expected)


def narrowest_type(values):
    def all_match(pattern):
        return values and all(
            re.fullmatch(pattern, value, re.ASCII) for value in values
        )

    for type_name, bits in (("int", 32), ("bigint", 64)):
        if all_match(r"[+-]?\d+") and None not in [
            plain.parse_csv_number(v, bits) for v in values
        ]:
            return type_name
    if all_match(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"):
        return "double"
    return "boolean" if all_match("(?i)true|false") else "string"


def test_schema_inference(spark, tables):
    column_values = defaultdict(list)
    for record in plain.read_csv_records(tables):
        if len(record["fields"] or []) == 12:
            for name, value in zip(plain.HEADER.split(","), record["fields"]):
                column_values[record["file_name"], name] += [value] if value else []
    expected = [
        (*key, narrowest_type(values), len(values))
        for key, values in column_values.items()
    ]
    assert_rows(queries.csv_infer_schema(spark, tables), expected)


def get_quarantine_reason(fields):
    if fields is None:
        return "bad_quoting"
    if len(fields) != 12:
        return "too_few_fields" if len(fields) < 12 else "too_many_fields"
    raw = dict(zip(plain.HEADER.split(","), fields))
    parsed = plain.parse_csv_row(fields)
    return (
        any(raw[name] and parsed[name] is None for name in plain.NUMBER_FIELDS)
        and "bad_number"
    )


def test_quarantines_malformed_records(spark, tables, tmp_path):
    malformed_rows = [
        {
            **row,
            "reason": get_quarantine_reason(row["fields"]),
            "n_fields": row["fields"] and len(row["fields"]),
        }
        for row in plain.read_csv_records(tables)
        if get_quarantine_reason(row["fields"])
    ]
    columns = ("record_id", "file_name", "reason", "n_fields")
    assert_rows(
        queries.csv_quarantine(spark, tables), select_columns(malformed_rows, *columns)
    )

    quarantine_path = str(tmp_path / "quarantine")
    intake.quarantine(
        QueryInputs(spark, tables).table("export_records"), quarantine_path
    )
    assert_rows(
        spark.read.parquet(quarantine_path),
        select_columns(malformed_rows, *columns, "raw_record"),
    )


def test_quarantine_validates_against_header_with_extra_columns(spark, tmp_path):
    # Synthetic records; all but the first are intentionally malformed.
    valid = "x, 7 ,,male,1,bio,2,,,,3,,post"
    raw_records = [
        valid,
        valid + '"',
        valid[2:],
        valid + ",y",
        valid.replace("3", "n/a"),
    ]
    df = create_small_dataframe(
        spark,
        [(n, "a", raw) for n, raw in enumerate(raw_records)],
        SCHEMAS["export_records"],
    )
    quarantine_df = intake.quarantine(
        df, str(tmp_path / "faulty"), ["extra", *plain.HEADER.split(",")]
    )
    reasons = ["bad_quoting", "too_few_fields", "too_many_fields", "bad_number"]
    assert_rows(quarantine_df.select("record_id", "reason"), enumerate(reasons, 1))


def test_intake_keeps_trusted_rows_indexes_labels_and_logs_stats(spark, tables, caplog):
    all_rows = plain.export(tables)
    trusted_rows = list(filter(plain.is_trusted, all_rows))
    counts = Counter(row["gender"] for row in trusted_rows)
    label_order = sorted(counts, key=lambda gender: (-counts[gender], gender))
    with caplog.at_level(logging.INFO, "profilelens"):
        result_df = queries.export_intake_job(spark, tables)
    labelled_rows = [
        {**row, "label": label_order.index(row["gender"])} for row in trusted_rows
    ]
    assert_rows(result_df, select_columns(labelled_rows, *result_df.columns))
    for pattern in ("gender_confidence: float", "stddev", f"all +{len(all_rows)} "):
        assert re.search(pattern, caplog.text)
    assert re.search(f"has_description +{len(trusted_rows)} ", caplog.text)

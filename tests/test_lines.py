"""Tests for CSV blocks that a task must read in multiple chunks. All records are synthetic."""

import pyarrow as pa
import pytest

from profilelens.jobs.intake import Intake
from profilelens.sources import lines
from profilelens.sources.export import stream_export
from profilelens.streaming.labelling import append_trusted_records
from profilelens.streaming.sinks import Sink
from tests import plain
from tests.support import assert_rows


def measure_block_read(raw_lines, n_batches):
    """Read a block of repeated lines and return peak Arrow memory in bytes and the line count."""
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    n_lines = 0
    columns = {
        "file_name": ["a.csv"] * len(raw_lines),
        "block": [0] * len(raw_lines),
        "line": raw_lines,
    }
    for batch in lines._pieces(pa.record_batch(columns) for _ in range(n_batches)):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        n_lines += sum(text.count(b"\n") + 1 for text in batch["text"].to_pylist())
    return peak_bytes, n_lines


def test_peak_memory_does_not_grow_with_block_size():
    raw_lines = [b'1,"' + b"a" * 200, b"b" * 200 + b'",2'] * 1_000
    (small_peak, _), (large_peak, n_lines) = measure_block_read(
        raw_lines, 20
    ), measure_block_read(raw_lines, 100)
    assert large_peak < min(1.5 * small_peak, 16 << 20) and n_lines == 200_000


def test_splits_batch_of_long_lines_into_chunks():
    raw_lines = [b"%d," % n + b"a" * 3_000 for n in range(10_000)]
    columns = {
        "file_name": ["a.csv"] * len(raw_lines),
        "block": [0] * len(raw_lines),
        "line": raw_lines,
    }
    chunks = list(lines._chunk_lines([pa.record_batch(columns)]))
    assert max(chunk.nbytes for chunk in chunks) < 2.1 * lines._CHUNK_BYTES
    combined = pa.concat_tables(chunks)
    assert combined["text"].to_pylist() == raw_lines
    assert combined["line_no"].to_pylist() == list(range(10_000))


@pytest.mark.parametrize("record", [b'1,"a\n"', b'1,"\n"', b'1,"a\nb\nc\n",2'])
def test_group_size_is_bounded_when_records_span_boundaries(record):
    records = [b'id,"text\n\n"', *[record] * 30_000]
    raw_lines = b"\n".join(records).split(b"\n")
    columns = {
        "file_name": ["a.csv"] * len(raw_lines),
        "block": [1] * len(raw_lines),
        "line": raw_lines,
    }
    fragments = pa.Table.from_batches(lines._pieces([pa.record_batch(columns)]))
    assert fragments["loose"].null_count == 0
    group_ids = lines._assign_record_groups(fragments)["group"].to_numpy()
    groups = [
        fragments.filter(group_ids == group_id) for group_id in sorted(set(group_ids))
    ]
    records_by_group = [lines._settled(group)["text"].to_pylist() for group in groups]
    assert sum(records_by_group, []) == records
    assert max(map(len, records_by_group)) <= lines._STRETCH_LINES


@pytest.fixture
def long_block(tmp_path, setting):
    """Write a CSV that one task reads in several chunks; return its directory and post texts by ID."""
    texts = {n: f"line of post {n}\n" * 100 for n in range(4_000)}
    records = [f'{n},,male,1,bio,2,,,,3,,"{text}"' for n, text in texts.items()]
    csv_path = tmp_path / "csv" / "a.csv"
    csv_path.parent.mkdir()
    assert (
        csv_path.write_text("\n".join([plain.HEADER, *records]))
        > 3 * lines._CHUNK_BYTES
    )
    setting("spark.sql.files.minPartitionNum", 1)
    return str(csv_path.parent), texts


def test_streaming_reassembles_records_across_chunks(spark, long_block, tmp_path):
    path, texts = long_block
    posts_df = append_trusted_records(
        stream_export(spark, path), Sink(str(tmp_path / "job"))
    )
    assert_rows(posts_df.select("unit_id", "text"), texts.items())


def test_intake_counts_each_record_once_across_chunks(spark, long_block):
    path, texts = long_block
    intake = Intake.read(spark, path)
    assert intake.n_read == len(texts)
    assert_rows(intake.posts.select("unit_id", "text"), texts.items())


def test_intake_limits_reassembly_groups_to_chunk_size(spark, long_block, monkeypatch):
    (path, texts), reassemble, max_bytes = (
        long_block,
        lines._settled,
        lines._CHUNK_BYTES,
    )

    def reassemble_with_size_check(fragments):
        if fragments["text"].nbytes > max_bytes:
            raise ValueError("a worker was handed more than a chunk")
        return reassemble(fragments)

    monkeypatch.setattr(lines, "_settled", reassemble_with_size_check)
    assert_rows(Intake.read(spark, path).posts.select("unit_id", "text"), texts.items())

import random
from pathlib import Path

import pytest
from profilelens.sources.export import stream_export
from profilelens.streaming.labelling import append_trusted_records
from profilelens.streaming.sinks import Sink
from tests import plain
from tests.support import assert_rows


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    sink = Sink(str(tmp_path / "job"))
    landing_dir.mkdir()
    # Synthetic records: one valid (sent twice), one truncated and one with low confidence.
    valid = '{0},,male,1,"two\nlines",3,,,,4,,post'
    truncated = "{0},,male,1,short"
    low_confidence = valid.replace(",1,", ",0.5,")
    csv_template = "\n".join([plain.HEADER, valid, valid, truncated, low_confidence])
    for new_file_ids in ([1, 2], [], [3]):
        for file_id in new_file_ids:
            (landing_dir / f"{file_id}.csv").write_text(csv_template.format(file_id))
        result_df = append_trusted_records(
            stream_export(spark, str(landing_dir), files_per_batch=1), sink
        )
        delete_last_commit(sink.folder)
    assert_rows(
        result_df,
        [(file_id, "male", "post", "two\nlines", 4, 3) for file_id in (1, 2, 3)] * 2,
    )

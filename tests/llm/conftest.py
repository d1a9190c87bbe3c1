import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from profilelens.llm.documents import read_documents
from profilelens.llm.tokenizing import DEFAULT_TOKENIZER, Encoder
from tests.llm import made_up


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a function that writes rows to a `documents` table of two Parquet files."""

    def write_documents(rows):
        table_dir = tmp_path_factory.mktemp("corpus") / "documents.parquet"
        table_dir.mkdir()
        for part in range(2):
            part_table = pa.Table.from_pylist(rows[part::2], made_up.ARROW_SCHEMA)
            pq.write_table(part_table, table_dir / f"{part}.parquet")
        return str(table_dir.parent)

    return write_documents


@pytest.fixture(scope="session")
def frame_of(spark, folder_of):
    """Return a factory for document DataFrames with extra columns to expose name collisions."""
    conflicting_cols = dict.fromkeys(made_up.CONFLICTING_COLUMNS, F.lit("clash"))
    return lambda rows: read_documents(spark, folder_of(rows)).withColumns(
        conflicting_cols
    )


@pytest.fixture(scope="session")
def docs(frame_of):
    return frame_of(made_up.make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(frame_of):
    return frame_of([])


@pytest.fixture(scope="session")
def texts():
    return made_up.texts_by_id(made_up.make_edge_case_rows())


@pytest.fixture(scope="session")
def tiny_texts(tiny):
    return made_up.texts_by_id(pq.read_table(f"{tiny}/documents.parquet").to_pylist())


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder.load(spark)


@pytest.fixture(scope="session")
def id_bytes():
    """Return a reference encoder that packs `tokenizers` ids and the EOS id as 32-bit integers."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )

    def encode(text):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        return b"".join(token.to_bytes(4, "little") for token in ids)

    return encode

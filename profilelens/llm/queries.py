"""Queries that run each operator on the full `documents` table, hashing texts and token ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.llm.documents import read_documents
from profilelens.llm.jaccard_join import JaccardJoin
from profilelens.llm.language_id import LanguageTagger
from profilelens.llm.masked_lm import EncodedCorpus, MaskedLanguageModel
from profilelens.llm.mixing import mix_documents
from profilelens.llm.packing import pack_in_hilbert_order
from profilelens.llm.quality import evaluate_quality
from profilelens.llm.substring_dedup import remove_repeated_passages
from profilelens.llm.suffix_dedup import remove_repeated_bytes
from profilelens.llm.token_store import write_token_store
from profilelens.llm.tokenizing import Encoder
from profilelens.workspace import make_unique_path


def language_id(spark: SparkSession, tables_path: str) -> DataFrame:
    """Predict each document's language with a tagger trained without the 25% `held_out` split."""
    docs = read_documents(spark, tables_path)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    tagged = LanguageTagger.fit(docs.filter(~held_out)).tag(docs)
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return tagged.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def quality_outliers(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return evaluate_quality(read_documents(spark, tables_path))


def pseudo_likelihood(spark: SparkSession, tables_path: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = EncodedCorpus.of(read_documents(spark, tables_path))
    return MaskedLanguageModel.fit(docs).score(docs)


def jaccard_components(spark: SparkSession, tables_path: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity >= 0.75 on 5-word shingles)."""
    return JaccardJoin.of(read_documents(spark, tables_path)).components()


def source_mixing(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return each document's probability and inclusion flag in a rebalanced 50% word sample."""
    return mix_documents(read_documents(spark, tables_path))


def suffix_array_dedup(spark: SparkSession, tables_path: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and summarize the removals per document."""
    return remove_repeated_bytes(read_documents(spark, tables_path)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, tables_path: str) -> DataFrame:
    """Remove duplicate 20-word passages and summarize the removals per document."""
    return remove_repeated_passages(read_documents(spark, tables_path)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    repeats AS (
        SELECT doc_id, start
        FROM (SELECT doc_id, words, unnest(range(1, len(words) - 18)) AS start FROM split)
        QUALIFY row_number() OVER (
            PARTITION BY words[start:start + 19] ORDER BY doc_id, start) > 1),
    removed AS (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""


def token_store_round_trip(spark: SparkSession, tables_path: str) -> DataFrame:
    """Write all token ids to a store in the shared directory, then read back and summarize them."""
    docs = read_documents(spark, tables_path)
    store_path = make_unique_path(spark, "tokens")
    store = write_token_store(docs, store_path, Encoder.load(spark))
    checksums = store.read().select(
        "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    return store.index().select("doc_id", "start").join(checksums, "doc_id")


def hilbert_packing(spark: SparkSession, tables_path: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    pieces = pack_in_hilbert_order(
        read_documents(spark, tables_path), Encoder.load(spark)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )

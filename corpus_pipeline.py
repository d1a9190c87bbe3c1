"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All but the
last return only the columns of `documents`. Every stage drops rows with a null id, deduplicates
by id, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.llm.documents import COLUMNS, deduplicate_by_id, read_documents
from profilelens.llm.jaccard_join import JaccardJoin
from profilelens.llm.language_id import LanguageTagger
from profilelens.llm.mixing import mix_documents
from profilelens.llm.packing import pack_in_hilbert_order
from profilelens.llm.shuffles import stage
from profilelens.llm.suffix_dedup import remove_repeated_bytes
from profilelens.llm.tokenizing import Encoder

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least 50% in one language, and set `lang` to that language.

    The tagger is fitted on the documents that have a `lang`. Documents whose text is null or has
    no letters are dropped. If no document has a `lang`, the result is empty.
    """
    tagged_df = LanguageTagger.fit(docs).tag(docs, keep=COLUMNS)
    accepted_df = tagged_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_df.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts with no words are all kept."""
    components_df = JaccardJoin.of(docs).components()
    return _filter_by_doc_ids(
        docs, components_df.filter(F.col("doc_id") == F.col("component_id"))
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Unaffected documents pass through
    unchanged, even if their text is null or empty.
    """
    modified_df = remove_repeated_bytes(docs, whole_characters=True).filter(
        "n_removed > 0"
    )
    remaining_df = modified_df.select(
        "doc_id", F.col("kept").cast("string").alias("rest")
    )
    updates = {
        "text": F.coalesce("rest", "text"),
        "n_chars": F.coalesce(F.length("rest").cast("bigint"), "n_chars"),
    }
    joined_df = deduplicate_by_id(docs, *COLUMNS[1:]).join(
        stage(remaining_df), "doc_id", "left"
    )
    return (
        joined_df.filter(~F.col("rest").eqNullSafe(""))
        .withColumns(updates)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balancing sources, languages and topics."""
    return _filter_by_doc_ids(docs, mix_documents(docs).filter("sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids, packed into 2048-token sequences."""
    return pack_in_hilbert_order(docs, Encoder.load(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _filter_by_doc_ids(docs: DataFrame, doc_ids_df: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, *COLUMNS[1:]).join(doc_ids_df, "doc_id", "left_semi")

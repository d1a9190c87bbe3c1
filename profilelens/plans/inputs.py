"""Shared query inputs and their DuckDB SQL equivalents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from profilelens.models.classifier import Classifier
from profilelens.models.training import Examples, Learner
from profilelens.operators.distribution import (
    deduplicate_by_key,
    repartition_small_scan,
)
from profilelens.operators.features import Vectorizer
from profilelens.operators.splits import assign_train_test_split
from profilelens.operators.trust import trusted
from profilelens.sources.records import format_csv_output, data_records, delimitable
from profilelens.sources.tables import (
    read_stop_words,
    read_table,
    stream_table,
    table_path,
)
from profilelens.workspace import make_unique_path


@dataclass(frozen=True)
class QueryInputs:
    """Provides the tables in a directory and the derived inputs shared across queries."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transformations."""
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return stream_table(self.spark, self.folder, name)

    def posts(self) -> DataFrame:
        """Return all crowd-labelled posts."""
        return self.table("profile_posts")

    def trusted(self) -> DataFrame:
        """Return the posts that are eligible for training."""
        return trusted(self.posts())

    def corpus(self) -> DataFrame:
        """Return all crowd-labelled posts, repartitioned for parallel text processing."""
        return repartition_small_scan(self.posts(), "unit_id")

    def trusted_corpus(self) -> DataFrame:
        """Return the trusted posts, repartitioned for parallel text processing."""
        return repartition_small_scan(self.trusted(), "unit_id")

    def feed(self, *required_columns: str) -> DataFrame:
        """Return new posts with no nulls in the required columns, deduplicated by `post_id`."""
        return deduplicate_by_key(
            self.table("post_feed").dropna(subset=list(required_columns)), "post_id"
        )

    def stop_words(self) -> tuple[str, ...]:
        """Return the stop words in lowercase."""
        return read_stop_words(self.spark, table_path(self.folder, "stop_words"))

    def split_examples(self) -> Examples:
        """Return the trusted posts with their per-field features and train/test assignment."""
        vectorizer = Vectorizer.per_field(self.stop_words())
        return Examples.of(assign_train_test_split(self.trusted_corpus()), vectorizer)

    def classifier(self, learner: Learner) -> Classifier:
        """Train a classifier on the per-field features of all trusted posts."""
        vectorizer = Vectorizer.per_field(self.stop_words())
        return Classifier.train(self.trusted_corpus(), vectorizer, learner)

    def records(self) -> DataFrame:
        """Return the archived export's raw records, repartitioned for parallel parsing."""
        return repartition_small_scan(self.table("export_records"), "record_id")

    def csv_export(self, every_record: bool = False) -> str:
        """Write the archived export as CSV files in the shared directory and return their path.

        Records that are not `delimitable` are excluded by default. Line-based readers can set
        `every_record` to include them, in which case headers appear only at the top of each file.
        """
        records = (data_records if every_record else delimitable)(self.records())
        path = make_unique_path(self.spark, "export")
        sorted_records = records.sortWithinPartitions("record_id")
        format_csv_output(sorted_records).write.option("maxRecordsPerFile", 0).text(
            path
        )
        return path


TRUSTED_SQL = """(
    SELECT * FROM profile_posts
    WHERE gender_confidence = 1 AND (contains(gender, 'male') OR contains(gender, 'brand'))
      AND text IS NOT NULL AND description IS NOT NULL)"""
STOP_LIST_SQL = "(SELECT lower(word) FROM stop_words)"
UNTAGGED_SQL = "regexp_replace(text, '<[^>]*>', '', 'g')"
WHITELISTED_SQL = "regexp_replace(description, '[^ ''a-zA-Z0-9,.?!]', '', 'g')"


def words_sql(posts_sql: str) -> str:
    """Build a subquery that explodes each post's text into `word` rows, excluding stop words."""
    return rf"""(
        SELECT * FROM (
            SELECT *, lower(unnest(regexp_extract_all({UNTAGGED_SQL}, '\w+'))) AS word FROM {posts_sql})
        WHERE word NOT IN {STOP_LIST_SQL})"""

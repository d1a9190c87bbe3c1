"""Resource limits, each configurable through the Spark session config."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A limit defined by a Spark config key and a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A deep tree grows with its training set and must fit in a single process.
MAX_TRAINING_ROWS = Limit("spark.profilelens.maxTrainingRows", 250_000)
# Every node of a model stores a count per class.
MAX_CLASSES = Limit("spark.profilelens.maxClasses", 1_000)
# The stop word list is serialized with every task and saved with every model.
MAX_STOP_WORDS = Limit("spark.profilelens.maxStopWords", 100_000)
# Spark's built-in CSV parser, which reads exports line by line, preallocates this many fields.
MAX_FIELDS_PER_LINE = Limit("spark.profilelens.maxFieldsPerLine", 1_000_000)

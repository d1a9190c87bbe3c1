"""Model registry that stores classifier versions and tracks which one is being served."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from profilelens.models.classifier import Classifier
from profilelens.sources.files import create_marker, list_names


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of numbered ``versions`` and a ``service`` deployment log, both append-only."""

    spark: SparkSession
    folder: str

    def add(self, classifier: Classifier) -> int:
        """Save a classifier as the next version and return the version number."""
        version = len(list_names(self.spark, f"{self.folder}/versions")) + 1
        classifier.save(self.spark, self._path(version))
        return version

    def load(self, version: int) -> Classifier:
        """Load the given classifier version."""
        return Classifier.load(self.spark, self._path(version))

    def serve(self, version: int) -> None:
        """Mark a saved version as the current serving version."""
        if not Classifier.is_saved(self.spark, self._path(version)):
            raise FileNotFoundError(f"{self.folder} has no version {version}")
        create_marker(
            self.spark, f"{self.folder}/service/{len(self._log()):010d}.{version}"
        )

    def in_service(self) -> int | None:
        """Return the current serving version, or None if no version has been deployed."""
        log = self._log()
        return int(log[-1].partition(".")[2]) if log else None

    def _log(self) -> list[str]:
        return list_names(self.spark, f"{self.folder}/service")

    def _path(self, version: int) -> str:
        return f"{self.folder}/versions/{version}"

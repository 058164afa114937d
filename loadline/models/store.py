"""Versioned model storage in ``<folder>/<name>/<version>/``, with ``manifest.json`` written last.

Saves are append-only, so a failed training run leaves the previous model in use.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from loadline import files


class ModelNotFoundError(LookupError):
    """Raised when a job needs a model that has not been trained."""


class SavedModel(NamedTuple):
    path: str
    manifest: dict


@dataclass(frozen=True)
class ModelStore:
    spark: SparkSession
    folder: str

    def save(
        self,
        name: str,
        manifest: dict,
        write_artifacts: Callable[[str], None] | None = None,
    ) -> None:
        """Save a new version. ``write_artifacts`` receives its path to write additional files."""
        path = self._path(name, max(self._versions(name), default=0) + 1)
        if write_artifacts:
            write_artifacts(path)
        files.write_json(self.spark, f"{path}/manifest.json", manifest)

    def find(self, name: str) -> SavedModel | None:
        """Return the latest fully written version, or None if there is none."""
        for version in sorted(self._versions(name), reverse=True):
            path = self._path(name, version)
            if manifest := files.read_json(self.spark, f"{path}/manifest.json"):
                return SavedModel(path, manifest)
        return None

    def get(self, name: str) -> SavedModel:
        if saved := self.find(name):
            return saved
        raise ModelNotFoundError(f"No {name} model is saved in {self.folder}")

    def _path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/v{version}"

    def _versions(self, name: str) -> list[int]:
        paths = files.glob(self.spark, f"{self.folder}/{name}/v[0-9]*")
        return [int(path.rpartition("/v")[2]) for path in paths]

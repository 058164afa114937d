"""Batch and streaming readers for the parcel service's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from loadline import schemas


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns declared in its schema."""


@dataclass(frozen=True)
class Tables:
    """A folder of tables, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.ddl(schemas.TABLES[name])).parquet(
            self.path(name)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, including files added later."""
        reader = self.spark.readStream.schema(schemas.ddl(schemas.TABLES[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check_columns(self, *names: str) -> None:
        """Raise an error listing missing columns, which an explicit schema would read as null."""
        missing = []
        for name in names:
            actual_columns = self.spark.read.parquet(self.path(name)).columns
            missing += [
                f"{name}.{c}" for c in schemas.TABLES[name] if c not in actual_columns
            ]
        if missing:
            raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")

    def version(self, name: str) -> str:
        """Return a fingerprint that changes when any table file does, using only file metadata."""
        listing = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        digest = listing.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        )
        return digest.first()[0] or "empty"

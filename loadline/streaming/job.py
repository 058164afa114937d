"""Streaming jobs that write to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadline.frames import create_small_df
from loadline.sinks.tables import VersionedTable
from loadline.workspace import scratch_scope

# Version 0 holds a table's initial contents, before the stream starts.
SEED_VERSION = 0

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamJob:
    """A stream with callbacks to commit each micro-batch as a table version and read the result.

    Offsets and state are checkpointed in the job's folder. On restart, Spark replays the unfinished
    micro-batch with the same batch ID, and ``commit`` overwrites its earlier output.
    """

    updates: DataFrame
    folder: str
    commit: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or ``availableNow`` if unset.

        Arbitrarily late rows are accepted, so state must be kept off-heap. The state store
        therefore defaults to RocksDB unless the session already configures one.
        """
        conf = self.updates.sparkSession.conf
        conf.set(_STATE_STORE, conf.get(_STATE_STORE, _ROCKSDB))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.updates.writeStream.outputMode("update")
            .foreachBatch(self._commit_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the current result."""
        self.start().awaitTermination()
        return self.result()

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.updates.sparkSession):
            self.commit(batch, SEED_VERSION + 1 + batch_id)


def build_upsert_job(
    updates: DataFrame,
    folder: str,
    key_columns: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    seed: DataFrame | None = None,
) -> StreamJob:
    """Build a job that upserts ``finish(batch)`` into a table initialized from ``seed``."""
    spark = updates.sparkSession
    schema = (
        finish(create_small_df(spark, updates.schema)).schema
        if seed is None
        else seed.schema
    )
    table = VersionedTable(spark, f"{folder}/table", schema, key_columns)
    if seed is not None and not table.versions():
        table.write(seed, SEED_VERSION)
    return StreamJob(
        updates,
        folder,
        lambda batch, version: table.write(finish(batch), version),
        table.read,
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, however far apart the duplicates arrive.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle. This keeps a constantly redelivered row from overloading the task that handles its ID.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )

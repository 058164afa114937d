"""Match each compact window in a corpus to the earliest window with the same signature.

There is about one window for every two words, and most signatures are unique. Windows are
therefore shuffled as packed arrays, one per text batch and signature range, and only duplicates
are expanded into rows. To limit skew, a hot signature sends only its earliest window in the batch
to its bucket. The rest are deferred and resolved with a regular join, which Spark can split.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, octet_length, shiftright

from loadline.llm.arrays import (
    pack,
    split_batches_by_size,
    start_offsets,
    unpack,
    rebatch_by_key,
)
from loadline.llm.compact_windows import (
    PassageSearchConfig,
    band_windows,
    shingle_hashes,
)
from loadline.llm.rows import broadcast_if_small
from loadline.session import parallelism
from loadline.workspace import materialize_with_cleanup

BATCH_BYTES = 2**20

# This much text yields about half a million windows, the number a task sorts at a time.
_BUCKET_TEXT_BYTES = 6 * 2**20
_CROWD = 4

# A window is encoded as three integers. Its place packs, from high bits to low: the root position,
# the offset back to the first passage, the passage count, and a flag set when deferred windows
# depend on this one.
_SIGNATURE, _DOC, _PLACE = range(3)
_ROOT_SHIFT = 32
_BACK_SHIFT = 16
_WIDTH_SHIFT = 1
_FIELD = 2**15 - 1
_AWAITED = 1

_COLUMNS = ("signature", "doc", "place", "source", "their_place")


def find_duplicate_windows(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return the windows (``doc``, ``root``, ``first``, ``end``) whose signature occurs earlier.

    The first occurrence is in ``source``, possibly the same document, with its root at ``theirs``.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(math.ceil(total_bytes / _BUCKET_TEXT_BYTES), parallelism(spark))
    matches = (
        texts.select("doc", "text")
        .mapInArrow(
            lambda batches: _pack_windows_by_bucket(batches, config, buckets),
            "bucket long, windows binary",
        )
        .repartition(max(buckets // 2, parallelism(spark)), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_answers, ", ".join(f"{name} long" for name in _COLUMNS))
    )
    materialized = materialize_with_cleanup(spark, lambda: matches)
    source_lookup = broadcast_if_small(
        materialized.filter(isnull("doc")).drop("doc", "place")
    )
    deferred = materialized.filter(isnull("source")).drop("source", "their_place")
    windows = materialized.filter(isnull("signature")).unionByName(
        deferred.join(source_lookup, "signature")
    )

    root, source_root = (
        shiftright(name, _ROOT_SHIFT) for name in ("place", "their_place")
    )
    offset, width = (
        shiftright("place", n).bitwiseAND(_FIELD) for n in (_BACK_SHIFT, _WIDTH_SHIFT)
    )
    positions = {
        "root": root,
        "first": root - offset,
        "end": root - offset + width,
        "theirs": source_root,
    }
    return windows.select(
        "doc",
        "source",
        *(col.cast("int").alias(name) for name, col in positions.items()),
    )


def _pack_windows_by_bucket(
    batches: Iterator[pa.RecordBatch], config: PassageSearchConfig, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's windows by bucket. Deferred windows get a separate, negative bucket ID."""
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        windows = _extract_windows(batch, config)
        windows = windows.take(np.argsort(windows[:, _SIGNATURE]), axis=0)
        hot_indices = np.flatnonzero(
            _run_lengths_per_element(windows[:, _SIGNATURE]) > _CROWD
        )
        is_first = (
            _find_first_occurrences(windows[hot_indices]) == windows[hot_indices]
        ).all(axis=1)
        windows[hot_indices[is_first], _PLACE] |= _AWAITED
        direct = np.delete(windows, hot_indices[~is_first], axis=0)
        deferred = windows[hot_indices[~is_first]]

        bucket = ((direct[:, _SIGNATURE] >> 32) + 2**31) * buckets >> 32
        bucket, sizes = np.unique(bucket, return_counts=True)
        bucket = np.append(bucket, -1 - batch["doc"][0].as_py() % 2**62)
        packed = pack(
            np.vstack([direct, deferred]).ravel(), 3 * np.append(sizes, len(deferred))
        )
        yield pa.record_batch({"bucket": bucket, "windows": packed})
    # The Python worker is reused and would otherwise hold this memory through all later stages.
    pa.default_memory_pool().release_unused()


def _extract_windows(texts: pa.RecordBatch, config: PassageSearchConfig) -> np.ndarray:
    shingles, lengths = shingle_hashes(texts["text"], config.shingle_words)
    signature, root, first, end = map(
        np.concatenate, zip(*band_windows(shingles, lengths, config))
    )
    doc_index = np.arange(len(texts)).repeat(lengths)[root]
    position = (root - start_offsets(lengths)[doc_index]) << _ROOT_SHIFT
    position |= (root - first) << _BACK_SHIFT | (end - first) << _WIDTH_SHIFT
    return np.column_stack(
        [signature.view(np.int64), texts["doc"].to_numpy()[doc_index], position]
    )


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield duplicates with their source, lookup rows for hot signatures, and deferred windows."""
    for batch in rebatch_by_key(batches, "bucket"):
        is_direct = batch["bucket"].to_numpy() >= 0
        direct, deferred = (
            unpack(batch["windows"].filter(mask), np.int64).reshape(-1, 3)
            for mask in (is_direct, ~is_direct)
        )
        order = np.argsort(direct[:, _SIGNATURE])
        has_match = (_run_lengths_per_element(direct[order, _SIGNATURE]) > 1) | (
            direct[order, _PLACE] & _AWAITED > 0
        )
        direct = direct.take(order[has_match], axis=0)
        earliest = _find_first_occurrences(direct)
        is_duplicate = (earliest != direct).any(axis=1)
        source_lookup = np.unique(earliest[direct[:, _PLACE] & _AWAITED > 0], axis=0)
        yield _rows(
            None, *direct[is_duplicate, _DOC:].T, *earliest[is_duplicate, _DOC:].T
        )
        yield _rows(
            source_lookup[:, _SIGNATURE], None, None, *source_lookup[:, _DOC:].T
        )
        yield _rows(*deferred.T, None, None)


def _rows(*columns: np.ndarray | None) -> pa.RecordBatch:
    nulls = pa.nulls(
        next(len(values) for values in columns if values is not None), pa.int64()
    )
    return pa.record_batch(
        [nulls if values is None else values for values in columns], _COLUMNS
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    return starts, np.diff(starts, append=len(values))


def _run_lengths_per_element(values: np.ndarray) -> np.ndarray:
    _, lengths = _find_runs(values)
    return lengths.repeat(lengths)


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    """Map each window to the earliest one with its signature. Input must be sorted by signature."""
    signature, doc, position = windows.T
    starts, lengths = _find_runs(signature)
    source = np.minimum.reduceat(doc, starts).repeat(lengths)
    position = np.where(doc == source, position, np.iinfo(np.int64).max)
    return np.column_stack(
        [signature, source, np.minimum.reduceat(position, starts).repeat(lengths)]
    )

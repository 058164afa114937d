"""Compute training-set counts for the n-grams ending at each token of a corpus.

One row per n-gram would be many times larger than the text. Instead, documents are stored in
chunks. Each chunk pre-aggregates its n-grams, shuffles their 64-bit hashes to buckets as packed
arrays, and receives the global counts in the same order. A bucket receives each n-gram once per
chunk regardless of frequency, and holds only its distinct keys in memory. The number of buckets
scales with the corpus, so bucket size stays constant.
"""

import enum
import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id, size

from loadline.frames import union_by_name
from loadline.llm.arrays import (
    encode_words,
    join_lists,
    pack,
    splitmix64,
    split_batches_by_size,
    split_lists,
    start_offsets,
    unpack,
)
from loadline.session import parallelism, slice_rows
from loadline.workspace import materialize

MAX_ORDER = 7

# Chunk text size and bucket size, as multiples of the target row count per task.
_CHUNK_BYTES_PER_ROW = 32
_BUCKET_KEYS_PER_ROW = 16
# Buckets are processed in this many shuffle rounds, with only one round on disk at a time.
_SHUFFLES = 3

_START, _END = 1, 2
_ESCAPE = 255
_COUNTS_SCHEMA = "small binary, large array<long>"


class SplitRole(enum.IntEnum):
    """KEPT and DELETED documents form the training set; DELETED can be excluded from the counts."""

    UNSEEN = 0
    KEPT = 1
    DELETED = 2


@dataclass(frozen=True)
class CountedChunk:
    """``counts[n - 1, token]`` for a chunk of documents, each terminated by an end token."""

    role: SplitRole
    doc_ids: pa.Array
    lengths: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Totals:
    """Document and token totals of the counted splits, and the full training vocabulary size."""

    documents: int
    tokens: int
    vocabulary: int


class NgramCounts:
    """N-gram counts for documents with ``doc_id``, ``role`` and non-null ``text`` columns."""

    def __init__(self, docs: DataFrame, order: int) -> None:
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
        rows_per_task = slice_rows(docs.sparkSession)
        self.order = order
        self._chunks = materialize(
            docs.mapInArrow(
                functools.partial(
                    _encode_chunks, limit=rows_per_task * _CHUNK_BYTES_PER_ROW
                ),
                "role long, tokens long, doc_ids array<long>, lengths array<long>, "
                "words binary, codes binary",
            ).withColumn("chunk", monotonically_increasing_id())
        )
        sizes = self._chunks.groupBy("role").agg(
            F.sum(size("doc_ids")), F.sum("tokens")
        )
        self._sizes = np.zeros((len(SplitRole), 2), np.int64)
        for role, num_docs, num_tokens in sizes.collect():
            self._sizes[role] = num_docs, num_tokens

        num_keys = order * int(self._sizes[:, 1].sum())
        buckets = max(math.ceil(num_keys / (rows_per_task * _BUCKET_KEYS_PER_ROW)), 1)
        shuffle_rounds = range(min(_SHUFFLES, buckets))
        self._answers = union_by_name(
            *(materialize(self._exchange(buckets, turn)) for turn in shuffle_rounds)
        )
        self._vocabulary = self._answers.agg(F.sum("vocabulary")).first()[0] or 0

    def over_all(
        self, func: Callable[[CountedChunk, Totals], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every chunk, using counts from all training documents."""
        return self._apply(self._chunks, func, schema, without_deleted=False)

    def over_deleted(
        self, func: Callable[[CountedChunk, Totals], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the chunks of the deleted split, using counts from the kept split."""
        deleted_chunks = self._chunks.where(col("role") == SplitRole.DELETED.value)
        return self._apply(deleted_chunks, func, schema, without_deleted=True)

    def _exchange(self, buckets: int, turn: int) -> DataFrame:
        emit_requests = functools.partial(
            _emit_count_requests, order=self.order, buckets=buckets, turn=turn
        )
        num_partitions = max(
            math.ceil(buckets / _SHUFFLES), parallelism(self._chunks.sparkSession)
        )
        return (
            self._chunks.drop("doc_ids")
            .mapInArrow(
                emit_requests,
                f"chunk long, role long, bucket long, keys array<long>, {_COUNTS_SCHEMA}",
            )
            .repartition(num_partitions, "bucket")
            # Each bucket reads its requests twice: first to aggregate counts, then to respond.
            .withColumn("answering", explode(lit([False, True])))
            .sortWithinPartitions("bucket", "answering")
            .mapInArrow(
                _resolve_count_requests,
                f"chunk long, bucket long, without_deleted boolean, vocabulary long, {_COUNTS_SCHEMA}",
            )
        )

    def _apply(
        self, chunks: DataFrame, func: Callable, schema: str, without_deleted: bool
    ) -> DataFrame:
        counted_roles = (
            [SplitRole.KEPT] if without_deleted else [SplitRole.KEPT, SplitRole.DELETED]
        )
        totals = Totals(
            *self._sizes[counted_roles].sum(axis=0).tolist(), self._vocabulary
        )
        order = self.order

        def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            (record,) = chunk.to_struct_array()
            keys = _ngram_keys(record, order)
            _, rank = np.unique(keys, return_inverse=True)
            counts = _decode_counts(responses.sort_by("bucket"))[
                rank.reshape(keys.shape)
            ]
            role = SplitRole(record["role"].as_py())
            lengths = record["lengths"].values.to_numpy()
            return func(
                CountedChunk(role, record["doc_ids"].values, lengths, counts), totals
            )

        responses = self._answers.where(col("without_deleted") == without_deleted)
        return (
            chunks.groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
            .applyInArrow(process_chunk, schema)
        )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Encode documents as single-role chunks of distinct word hashes and compressed word codes."""
    for docs in _rebatch_by_role(batches, limit):
        words, codes, lengths = encode_words(docs["text"])
        codes = np.insert(codes, lengths.cumsum(), len(words))
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.record_batch(
            {
                "role": [docs["role"][0].as_py()],
                "tokens": [len(codes)],
                "doc_ids": join_lists(docs["doc_id"], [len(docs)]),
                "lengths": [lengths + 1],
                "words": [np.append(words, np.uint64(_END)).tobytes()],
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )


def _rebatch_by_role(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield single-role batches of about ``limit`` bytes, regardless of input batch boundaries."""
    buffers: dict[SplitRole, list[pa.RecordBatch]] = defaultdict(list)
    for batch in split_batches_by_size(batches, "text", limit // 8):
        for role in SplitRole:
            if docs := batch.filter(batch["role"].to_numpy() == role):
                buffers[role].append(docs)
                if sum(buffered.nbytes for buffered in buffers[role]) >= limit:
                    yield pa.concat_batches(buffers.pop(role))
    yield from map(pa.concat_batches, buffers.values())


def _ngram_keys(chunk: pa.StructScalar, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token into ``keys[n - 1, token]``, with n in the low bits."""
    byte_planes = pa.decompress(
        chunk["codes"].as_buffer(), 4 * chunk["tokens"].as_py(), "zstd"
    )
    codes = np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view(np.int32)
    words = np.frombuffer(chunk["words"].as_py(), np.uint64)[codes]
    starts = start_offsets(chunk["lengths"].values.to_numpy())
    keys = np.empty((order, len(words)), np.uint64)
    keys[0] = splitmix64(words) << 3 | 1
    for n in range(2, order + 1):
        context = np.roll(keys[n - 2], 1)
        context[starts] = _START
        keys[n - 1] = splitmix64(splitmix64(context) + words) << 3 | n
    return keys


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, buckets: int, turn: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's sorted keys and local counts for the buckets in shuffle round ``turn``."""

    def get_bucket_ids(keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * buckets >> 32).view(np.int64)

    for chunk in (chunk for batch in batches for chunk in batch.to_struct_array()):
        keys = _ngram_keys(chunk, order).ravel()
        keys, counts = np.unique(
            keys[get_bucket_ids(keys) % _SHUFFLES == turn], return_counts=True
        )
        bucket_ids, sizes = np.unique(get_bucket_ids(keys), return_counts=True)
        yield pa.record_batch(
            {
                "chunk": pa.repeat(chunk["chunk"], len(bucket_ids)),
                "role": pa.repeat(chunk["role"], len(bucket_ids)),
                "bucket": bucket_ids,
                "keys": join_lists(keys.view(np.int64), sizes),
                **_encode_counts(counts, sizes),
            }
        )


def _resolve_count_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's totals per chunk. Deleted-split chunks also get kept-split totals."""
    for _, bucket_batches in itertools.groupby(
        _split_by_bucket_and_phase(batches), lambda batch: batch["bucket"][0]
    ):
        key_index = pd.Index([], np.int64)
        train_counts = np.zeros(0)
        kept_counts = np.zeros(0)
        for requests in bucket_batches:
            (keys, sizes), roles = (
                split_lists(requests["keys"]),
                requests["role"].to_numpy(),
            )
            if not requests["answering"][0].as_py():
                counts = _decode_counts(requests)
                roles = roles.repeat(sizes)
                indices, key_index = key_index.append(pd.Index(keys)).factorize()
                train_counts = np.bincount(
                    indices,
                    np.append(train_counts, counts * (roles != SplitRole.UNSEEN)),
                )
                kept_counts = np.bincount(
                    indices, np.append(kept_counts, counts * (roles == SplitRole.KEPT))
                )
                unreported_vocab_size = np.count_nonzero(
                    train_counts[key_index.to_numpy() & MAX_ORDER == 1]
                )
                continue
            indices = key_index.get_indexer(keys)
            is_deleted = roles == SplitRole.DELETED
            yield _build_count_response(
                requests, train_counts[indices], False, unreported_vocab_size
            )
            yield _build_count_response(
                requests.filter(is_deleted),
                kept_counts[indices[is_deleted.repeat(sizes)]],
                True,
                0,
            )
            unreported_vocab_size = 0


def _split_by_bucket_and_phase(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_key = 2 * batch["bucket"].to_numpy() + batch["answering"].to_numpy(
            zero_copy_only=False
        )
        bounds = np.flatnonzero(np.diff(group_key, prepend=-1, append=-1))
        yield from (batch[start:end] for start, end in itertools.pairwise(bounds))


def _build_count_response(
    requests: pa.RecordBatch, totals: np.ndarray, without_deleted: bool, vocab_size: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "chunk": requests["chunk"],
            "bucket": requests["bucket"],
            "without_deleted": np.full(len(requests), without_deleted),
            "vocabulary": (np.arange(len(requests)) == 0) * vocab_size,
            **_encode_counts(
                totals.astype(np.int64), requests["keys"].value_lengths().to_numpy()
            ),
        }
    )


def _encode_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """Encode lists of counts as one byte per count, storing the rare overflows separately."""
    large_idx = np.flatnonzero(counts >= _ESCAPE)
    large_sizes = np.diff(np.searchsorted(large_idx, sizes.cumsum()), prepend=0)
    small = pack(np.minimum(counts, _ESCAPE).astype(np.uint8), sizes)
    return {"small": small, "large": join_lists(counts[large_idx], large_sizes)}


def _decode_counts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    counts = unpack(rows["small"], np.uint8).astype(np.int64)
    counts[counts == _ESCAPE] = pc.list_flatten(rows["large"]).to_numpy()
    return counts

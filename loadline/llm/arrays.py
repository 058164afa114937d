"""NumPy helpers for tasks that process a batch of texts as one flat array of words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The JVM and Python both retain the buffers of their largest batch, and Spark does not track that memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = np.searchsorted(
            cumulative_sizes,
            cumulative_sizes[start] - sizes[start] + limit,
            side="right",
        )
        stop = max(int(stop), start + 1)
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], text_col: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``limit`` bytes in the non-null ``text_col``, or a single row."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch[text_col]).to_numpy(), limit
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that consecutive rows with the same integer ``key`` stay in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch[key].to_numpy()))
        if len(boundaries):
            yield pa.concat_batches([*pending, batch[: boundaries[-1] + 1]])
            pending, batch = [], batch[boundaries[-1] + 1 :]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment: the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def split_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of non-null lists and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def join_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize lists as raw bytes, which Spark transfers far more cheaply than arrays."""
    offsets = np.append(0, np.cumsum(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize packed lists into one flat array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize non-null texts on ASCII whitespace, ignoring ASCII case.

    Returns the vocabulary hashes, each word's vocabulary index, and each text's word count.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes,
        words.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31

"""Cross-tokenizer alignment: match the tokens of vocabularies A and B that cover the same bytes.

Token boundaries shared by both tokenizers split a text into groups, and two tokens are linked if
their byte ranges overlap. Each id pair is counted once per document in which it is linked.

Most groups are a single A token and its exact match (``twins``), the B token with identical bytes.
A lookup array maps each A id to its exact match, and these links are counted in a vector the size
of A's vocabulary. Only the remaining links, from irregular groups, are shuffled as pairs, after
pre-aggregation in each task. Identical tokens that only partially overlap are also counted in the
vector, so that no document counts a pair twice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from loadline.frames import union_by_name
from loadline.llm.arrays import SMALL_BATCH_CONF, pack, split_batches_by_size, unpack
from loadline.llm.text import document_text
from loadline.llm.vocabularies import JointEncoder, Vocabulary
from loadline.session import overriding
from loadline.workspace import materialize, materialize_with_cleanup

# Maximum number of pair counts (16 bytes each) to broadcast. Less frequent pairs are joined.
MAX_BROADCAST_PAIRS = 2**21

_BATCH_BYTES = 2**21
_ID_BYTES = 2**19
_PAIRS_IN_MEMORY = 2**21
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class _Links(NamedTuple):
    """A batch's links, ordered by byte offset. ``ends`` flags which tokens end at each link."""

    doc: np.ndarray
    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    are_twins: np.ndarray


@dataclass(frozen=True)
class _Aligner:
    """The vocabulary metadata that tasks need to align encoded texts."""

    sizes: tuple[np.ndarray, np.ndarray]
    id_types: tuple[np.dtype, np.dtype]
    twins: np.ndarray

    @classmethod
    def between(cls, a: Vocabulary, b: Vocabulary) -> "_Aligner":
        # If two ids have the same bytes, keep the later: it is the regular token, not a byte fallback.
        b_id_by_bytes = {
            token_bytes: b_id
            for b_id, token_bytes in enumerate(b.spellings.to_pylist())
        }
        exact_matches = np.array(
            [
                b_id_by_bytes.get(token_bytes, -1)
                for token_bytes in a.spellings.to_pylist()
            ],
            np.int32,
        )
        sizes = tuple(pc.binary_length(vocab.spellings).to_numpy() for vocab in (a, b))
        return cls(sizes, (a.id_type, b.id_type), exact_matches)

    def token_counts(self, tokens: pa.RecordBatch) -> list[np.ndarray]:
        lengths = (
            pc.binary_length(tokens[side]).to_numpy().astype(np.int64) for side in "ab"
        )
        return [
            length // dtype.itemsize for length, dtype in zip(lengths, self.id_types)
        ]

    def links(self, tokens: pa.RecordBatch) -> _Links:
        """Build one link for each byte offset at which a token of A or B ends."""
        a, b = (unpack(tokens[side], dtype) for side, dtype in zip("ab", self.id_types))
        a_ends = np.cumsum(self.sizes[0][a])
        b_ends = np.cumsum(self.sizes[1][b])
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = _A_ENDS
        end_flags[b_ends] |= _B_ENDS
        ends = end_flags.compress(end_flags != 0)
        a_indices, b_indices = (
            np.cumsum(is_end) - is_end for is_end in (ends != _B_ENDS, ends != _A_ENDS)
        )
        doc_indices = np.arange(len(tokens)).repeat(self.token_counts(tokens)[0])[
            a_indices
        ]
        a, b = a[a_indices], b[b_indices]
        return _Links(doc_indices, a, b, ends, self.twins[a] == b)

    def irregular(self, links: _Links) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of links that are not exact matches, and their id pairs as integer keys."""
        indices = np.flatnonzero(~links.are_twins)
        return (
            indices,
            links.a[indices].astype(np.int64) * len(self.sizes[1]) + links.b[indices],
        )


def count_token_pairs(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Return each linked pair (``a_id``, ``b_id``) with its document frequency (``documents``)."""
    aligner = _Aligner.between(a, b)
    return _count_pair_documents(_encoded(docs, a, b), aligner).select(
        "a_id", "b_id", "documents"
    )


def build_token_mapping(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Build a mapping from vocabulary A to B, e.g. to transfer embeddings or logits.

    Each observed ``a_id`` maps to the ``b_id`` it is linked with in the most ``documents``, with
    ties going to the smallest id. ``share`` is that count divided by the sum over all its
    ``partners``. Rows and texts are handled as in ``align_documents``.
    """
    best = F.min(struct((-col("documents")).alias("rarity"), "b_id"))
    aggregations = (
        best["b_id"].alias("b_id"),
        F.max("documents").alias("documents"),
        (F.max("documents") / F.sum("documents")).alias("share"),
        count("*").alias("partners"),
    )
    return count_token_pairs(docs, a, b).groupBy("a_id").agg(*aggregations)


def align_documents(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return the ``doc_id``, alignment ``groups`` and link frequency statistics of each input row.

    Both vocabularies encode the text with a leading space and treat special tokens as plain text.
    ``groups`` lists the ids in the format ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` count tokens, groups and links. ``count_sum`` sums the links' corpus-wide counts,
    and ``n_best`` is the number of links whose A id has no pair with a higher count.

    Null or empty texts, and texts that either vocabulary cannot encode losslessly, get zero counts
    and empty groups. Texts are never truncated. Ids may be null, duplicate rows count as separate
    documents, other columns are ignored, and empty input yields no rows. ``broadcast_pairs``
    affects the query plan but not the result.
    """
    aligner = _Aligner.between(a, b)
    tokens = _encoded(docs, a, b)
    counts = _count_pair_documents(tokens, aligner)
    exact_count = F.max(when(isnull("pair"), col("documents")).otherwise(0)).alias(
        "twin"
    )
    id_stats = counts.groupBy("a_id").agg(F.max("documents").alias("best"), exact_count)
    stats_table = id_stats.toArrow()
    count_vectors = np.zeros((2, len(aligner.twins)), np.int64)
    count_vectors[:, stats_table["a_id"].to_numpy()] = (
        stats_table["twin"].to_numpy(),
        stats_table["best"].to_numpy(),
    )

    pairs = counts.where(isnotnull("pair"))
    threshold = _find_broadcast_threshold(pairs, broadcast_pairs)
    frequent_pairs = (
        pairs.where(col("documents") >= threshold).select("pair", "documents").toArrow()
    )
    lookups = (
        *count_vectors,
        frequent_pairs["pair"].to_numpy(),
        frequent_pairs["documents"].to_numpy(),
    )
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(lookups)

    def extract_rare_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(broadcast_lookups.value[2])
        for batch in split_batches_by_size(batches, "a", _ID_BYTES):
            links = aligner.links(batch)
            indices, pair_keys = aligner.irregular(links)
            is_rare = pair_index.get_indexer(pair_keys) < 0
            row_ids = batch["row"].take(links.doc[indices[is_rare]])
            yield pa.record_batch({"row": row_ids, "pair": pair_keys[is_rare]})

    if threshold > 1:
        rare_pairs = pairs.where(col("documents") < threshold).join(
            broadcast(id_stats), "a_id"
        )
        rare_totals = (
            tokens.mapInArrow(extract_rare_links, "row long, pair long")
            .join(rare_pairs, "pair")
            .groupBy("row")
            .agg(count_if(expr("documents = best")), F.sum("documents"))
            .toDF("row", "n_best", "count_sum")
        )
        tokens = tokens.join(rare_totals, "row", "left").fillna(
            0, ["n_best", "count_sum"]
        )
    else:
        tokens = tokens.withColumns({"n_best": lit(0), "count_sum": lit(0)})
    schema = ", ".join(
        ["doc_id long", *(f"{name} long" for name in _COUNT_COLUMNS), "groups string"]
    )
    return tokens.mapInArrow(
        lambda batches: _score_batches(batches, aligner, *broadcast_lookups.value),
        schema,
    )


def _encoded(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Encode each ``row`` into packed ids ``a`` and ``b``, materialized to avoid re-encoding."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = JointEncoder([a, b])
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            packed = [
                pack(ids, counts) for ids, counts in encoder.encode(batch["text"])
            ]
            yield pa.record_batch([batch["doc_id"], *packed], ["doc_id", "a", "b"])

    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    tokens = texts.mapInArrow(encode, "doc_id long, a binary, b binary")
    with overriding(docs.sparkSession, SMALL_BATCH_CONF):
        return materialize(tokens.withColumn("row", monotonically_increasing_id()))


def _count_pair_documents(tokens: DataFrame, aligner: _Aligner) -> DataFrame:
    """Count ``documents`` per (``a_id``, ``b_id``). ``pair`` is null for exact matches."""

    def build_counts() -> DataFrame:
        schema = (
            "twins array<struct<b_id:int, documents:long>>, pair long, documents long"
        )
        partial_counts = materialize(
            tokens.mapInArrow(
                lambda batches: _count_partition_pairs(batches, aligner), schema
            )
        )
        exact_counts = (
            partial_counts.select(posexplode("twins").alias("a_id", "twin"))
            .where(col("twin.documents") > 0)
            .groupBy("a_id", "twin.b_id")
            .agg(F.sum("twin.documents").alias("documents"))
        )
        b_vocab_size = len(aligner.sizes[1])
        irregular_counts = (
            partial_counts.where(isnotnull("pair"))
            .groupBy("pair")
            .agg(F.sum("documents").alias("documents"))
            .selectExpr(
                "*",
                f"int(pair div {b_vocab_size}) AS a_id",
                f"int(pair % {b_vocab_size}) AS b_id",
            )
        )
        return union_by_name(exact_counts, irregular_counts)

    with overriding(tokens.sparkSession, SMALL_BATCH_CONF):
        return materialize_with_cleanup(tokens.sparkSession, build_counts)


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch], aligner: _Aligner
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document counts per irregular pair, then one vector for exact matches."""
    vocab_size = len(aligner.twins)
    exact_counts = np.zeros(vocab_size, np.int64)
    buffered_counts = []
    vector_type = pa.list_(pa.struct({"b_id": pa.int32(), "documents": pa.int64()}))

    def flush() -> pa.RecordBatch:
        totals = pd.concat(buffered_counts).groupby(level=0, sort=False).sum()
        buffered_counts.clear()
        columns = {"pair": totals.index.to_numpy(), "documents": totals.to_numpy()}
        return pa.record_batch({"twins": pa.nulls(len(totals), vector_type), **columns})

    for batch in split_batches_by_size(batches, "a", _ID_BYTES):
        links = aligner.links(batch)
        exact_matches = _deduplicate_per_document(
            links.a[links.are_twins], links.doc[links.are_twins], len(batch)
        )
        exact_counts += np.bincount(exact_matches, minlength=vocab_size)
        indices, pair_keys = aligner.irregular(links)
        buffered_counts.append(
            pd.Series(
                _deduplicate_per_document(pair_keys, links.doc[indices], len(batch))
            ).value_counts()
        )
        if sum(map(len, buffered_counts)) > _PAIRS_IN_MEMORY:
            yield flush()
    if buffered_counts:
        yield flush()
    entries = pa.StructArray.from_arrays(
        [aligner.twins, exact_counts], ["b_id", "documents"]
    )
    null_column = pa.nulls(1, pa.int64())
    exact_matches = pa.ListArray.from_arrays([0, vocab_size], entries)
    yield pa.record_batch(
        {"twins": exact_matches, "pair": null_column, "documents": null_column}
    )


def _deduplicate_per_document(
    values: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> np.ndarray:
    bits = n_docs.bit_length()
    keys = np.sort(values.astype(np.int64) << bits | doc_indices)
    return keys[np.diff(keys, prepend=-1) != 0] >> bits


def _find_broadcast_threshold(pairs: DataFrame, limit: int) -> int:
    """Return the lowest power-of-two ``documents`` threshold that at most ``limit`` pairs reach."""
    bit_length = F.length(F.bin("documents"))
    for n_bits, n_pairs in sorted(
        pairs.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (limit := limit - n_pairs) < 0:
            return 2**n_bits
    return 1


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    aligner: _Aligner,
    exact_counts: np.ndarray,
    best_counts: np.ndarray,
    frequent_pairs: np.ndarray,
    pair_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Add the broadcast counts to the ``n_best`` and ``count_sum`` totals from rare pairs."""
    pair_index = pd.Index(frequent_pairs)
    pair_counts = np.append(pair_counts, 0)
    id_strings = pa.array(np.arange(max(map(len, aligner.sizes)))).cast(pa.string())
    labels = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, delimiter, "") for delimiter in ",|;"]
    )
    for batch in split_batches_by_size(batches, "a", _ID_BYTES):
        links, (n_a, n_b) = aligner.links(batch), aligner.token_counts(batch)
        (indices, pair_keys), link_counts = (
            aligner.irregular(links),
            exact_counts[links.a],
        )
        link_counts[indices] = pair_counts[pair_index.get_indexer(pair_keys)]
        doc_offsets = np.searchsorted(links.doc, np.arange(len(batch) + 1))
        n_best, count_sum = (
            np.diff(np.cumulative_sum(link_values, include_initial=True)[doc_offsets])
            + batch[name].to_numpy()
            for name, link_values in (
                ("n_best", link_counts == best_counts[links.a]),
                ("count_sum", link_counts),
            )
        )
        n_links = np.diff(doc_offsets)
        metrics = n_a, n_b, n_a + n_b - n_links, n_links, n_best, count_sum
        groups = _serialize_groups(links, n_a + n_b, labels)
        yield pa.record_batch(
            [batch["doc_id"], *metrics, groups], ["doc_id", *_COUNT_COLUMNS, "groups"]
        )


def _serialize_groups(
    links: _Links, token_counts: np.ndarray, labels: pa.StringArray
) -> pa.StringArray:
    """Serialize each document's groups. ``labels`` holds every id suffixed with ``,``, ``|`` and ``;``."""
    is_group_end = links.ends == _BOTH_END
    n_ids = len(labels) // 3
    a_links = np.flatnonzero(links.ends != _B_ENDS)
    b_links = np.flatnonzero(links.ends != _A_ENDS)
    last_a = np.flatnonzero(is_group_end[a_links])
    last_b = np.flatnonzero(is_group_end[b_links])
    # A tokens follow the B tokens of earlier groups; B tokens also follow their own group's A tokens.
    b_before = np.append(0, last_b + 1)[:-1].repeat(np.diff(last_a, prepend=-1))
    a_before = (last_a + 1).repeat(np.diff(last_b, prepend=-1))
    label_indices = np.empty(len(a_links) + len(b_links), np.int32)
    label_indices[np.arange(len(a_links)) + b_before] = links.a[a_links] + is_group_end[
        a_links
    ] * np.int32(n_ids)
    label_indices[np.arange(len(b_links)) + a_before] = links.b[b_links] + is_group_end[
        b_links
    ] * np.int32(2 * n_ids)
    token_labels = labels.take(label_indices)
    offsets = np.frombuffer(token_labels.buffers()[1], np.int32)[
        np.append(0, np.cumsum(token_counts))
    ]
    buffers = [None, pa.py_buffer(offsets), token_labels.buffers()[2]]
    serialized = pa.Array.from_buffers(pa.binary(), len(token_counts), buffers)
    return pc.binary_slice(serialized, 0, -1).view(pa.string())

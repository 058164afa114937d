"""Task-level computations for near-duplicate passage search, run after window matching.

Positions are shingle offsets from the start of a document, and end positions are exclusive.
"""

import enum
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loadline.llm.arrays import join_lists, ranges, splitmix64, start_offsets, unpack
from loadline.llm.compact_windows import (
    PassageSearchConfig,
    find_overlaps,
    passage_sums,
)
from loadline.llm.similar_spans import ROUNDING_TOLERANCE, find_similar_spans

# Candidate pairs are compared on the low 32 bits of their shingle hashes.
SHINGLE_DTYPE = np.uint32


class RowKind(enum.IntEnum):
    """The type of a row, which describes the shingles of ``doc`` from ``first`` to ``end``."""

    TEXT = enum.auto()  # The full document.
    MEETING = enum.auto()  # A candidate span to compare with an excerpt of ``source``.
    COLLIDING = (
        enum.auto()
    )  # Starts of passages colliding with an earlier document in every band.
    CUT = (
        enum.auto()
    )  # A duplicate of the span that starts at ``first - shift`` in ``source``.
    PASSAGE = (
        enum.auto()
    )  # A colliding passage with no exact source match, keyed by ``hash``.
    DEPARTURE = (
        enum.auto()
    )  # A boundary where the text diverges from a source, keyed by ``hash``.


def _schema(
    long_columns: str, int_columns: str, **other_columns: pa.DataType
) -> pa.Schema:
    numeric_columns = dict.fromkeys(long_columns.split(), pa.int64()) | dict.fromkeys(
        int_columns.split(), pa.int32()
    )
    return pa.schema(numeric_columns | other_columns)


COMPARISONS_SCHEMA = _schema(
    "doc source", "kind first end their_first their_end", shifts=pa.list_(pa.int32())
)
FINDINGS_SCHEMA = _schema("doc source hash", "kind first end shift", asks=pa.bool_())
BEST_MATCHES_SCHEMA = _schema("doc source hash", "root theirs passage shared")

# Candidates are ranked on this many passages around a boundary, and must reach this fraction of
# the similarity threshold on one. The fraction is well below 1 because the matching passage may
# lie between two of the ranked ones.
_RANKED_PASSAGES = 5
_RANKED_SHARE = 0.8


def build_comparisons(windows: pa.RecordBatch, config: PassageSearchConfig) -> pa.Table:
    """Merge windows that match nearby source positions into candidates, and find collisions."""
    doc, root, first, end, source, source_root = _columns_to_numpy(
        windows, "doc root first end source theirs"
    )
    docs, doc_idx = np.unique(doc, return_inverse=True)
    colliding_idx, first, end = find_overlaps(doc_idx, first, end, 1, config.bands)
    colliding = _build_table(
        COMPARISONS_SCHEMA,
        RowKind.COLLIDING,
        doc=docs[colliding_idx],
        first=first,
        end=end,
    )

    def is_group_start(values: np.ndarray, max_gap: int = 0) -> np.ndarray:
        breaks = values[1:] != values[:-1] if not max_gap else np.diff(values) > max_gap
        return np.append(True, breaks)[: len(values)]

    shift, margin = root - source_root, config.margin
    order = np.lexsort((shift, source, doc_idx))
    order = order[source[order] != doc[order]]
    diagonal = np.cumsum(
        is_group_start(doc[order])
        | is_group_start(source[order])
        | is_group_start(shift[order], margin)
    )
    order = order[np.lexsort((source_root[order], root[order], diagonal))]
    is_start = is_group_start(diagonal) | is_group_start(root[order], 2 * margin)
    starts = np.flatnonzero(is_start)
    candidate_idx, shifts = np.divmod(
        np.unique((np.cumsum(is_start) << 33) + shift[order] - 2**32), 2**33
    )
    candidates = _build_table(
        COMPARISONS_SCHEMA,
        RowKind.MEETING,
        doc=doc[order[starts]],
        source=source[order[starts]],
        first=np.maximum(root[order[starts]] - margin, 0),
        end=np.maximum.reduceat(root[order], starts) + margin + 1,
        their_first=np.maximum(
            np.minimum.reduceat(source_root[order], starts) - margin, 0
        ),
        their_end=np.maximum.reduceat(source_root[order], starts) + margin + 1,
        shifts=join_lists(shifts - 2**32, np.bincount(candidate_idx)),
    )
    return pa.concat_tables([candidates, colliding])


class _ShingledTexts:
    """The concatenated shingles of a batch's documents; ``uncut`` marks those not yet removed."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.docs = rows["doc"].to_numpy()
        self.shingles, lengths = _unpack_shingles(rows)
        self.starts = start_offsets(lengths)
        self.ends = np.cumsum(lengths)
        self.uncut = np.ones(len(self.shingles), bool)

    def spans(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each row's span in the concatenated shingles."""
        doc, first, end = _columns_to_numpy(rows, "doc first end")
        doc_idx = np.searchsorted(self.docs, doc)
        start = self.starts[doc_idx] + first
        return start, np.minimum(self.starts[doc_idx] + end, self.ends[doc_idx]) - start

    def places(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        doc_idx = np.searchsorted(self.ends, positions, side="right")
        return {"doc": self.docs[doc_idx], "first": positions - self.starts[doc_idx]}


class _MatchingRuns(NamedTuple):
    """Ordered runs of shingles that exactly match a candidate's source excerpt.

    ``meeting`` is the candidate's index, and ``theirs`` is the run's offset in the excerpt.
    """

    meeting: np.ndarray
    start: np.ndarray
    end: np.ndarray
    theirs: np.ndarray


def compare_passages(batch: pa.RecordBatch, config: PassageSearchConfig) -> pa.Table:
    """Return each document's duplicate spans, plus join keys to documents sharing its windows.

    A key row sets ``asks`` to request an earlier match if any of its shingles is not yet removed.
    """
    kind = batch["kind"].to_numpy()
    texts = _ShingledTexts(batch.filter(kind == RowKind.TEXT))
    candidates = batch.filter(kind == RowKind.MEETING)
    texts.uncut[ranges(*texts.spans(batch.filter(kind == RowKind.CUT)))] = False
    runs = _find_matching_runs(texts, candidates)
    spans = _cut_similar_spans(texts, candidates, runs, config)
    passages = _find_unmatched_passages(
        texts, batch.filter(kind == RowKind.COLLIDING), runs, config.shingles
    )
    return pa.concat_tables(
        [spans, passages, _find_boundary_shingles(texts, candidates, runs, config)]
    )


def _find_matching_runs(
    texts: _ShingledTexts, candidates: pa.RecordBatch
) -> _MatchingRuns:
    """Find runs of consecutive shingles shared with each candidate's source excerpt.

    A shingle aligns on the candidate's first diagonal if it matches there, and otherwise with its
    first occurrence in the excerpt.
    """
    (start, lengths), (source_keys, source_lengths) = texts.spans(
        candidates
    ), _unpack_shingles(candidates)
    row_indices = np.arange(len(candidates))
    source_starts = start_offsets(source_lengths)
    candidate_idx, doc_pos = row_indices.repeat(lengths), ranges(start, lengths)
    doc_keys, source_keys = (
        candidate_idx << 32 | texts.shingles[doc_pos],
        row_indices.repeat(source_lengths) << 32 | source_keys,
    )
    source_pos = pc.index_in(doc_keys, pa.array(source_keys)).fill_null(-1).to_numpy()
    candidate_idx, doc_pos, doc_keys, source_pos = (
        values[source_pos >= 0]
        for values in (candidate_idx, doc_pos, doc_keys, source_pos)
    )

    first, source_first = _columns_to_numpy(candidates, "first their_first")
    shift = pc.list_element(candidates["shifts"], 0).to_numpy()
    diagonal = (
        doc_pos + (first - start - shift - source_first + source_starts)[candidate_idx]
    )
    diagonal = np.where(
        (0 <= diagonal) & (diagonal < len(source_keys)), diagonal, source_pos
    )
    source_pos = np.where(source_keys[diagonal] == doc_keys, diagonal, source_pos)
    continues_run = (
        (np.diff(doc_pos) == 1)
        & (np.diff(source_pos) == 1)
        & (np.diff(candidate_idx) == 0)
    )
    run_starts = np.flatnonzero(np.append(True, ~continues_run)[: len(doc_pos)])
    sizes, candidate_idx = (
        np.diff(run_starts, append=len(doc_pos)),
        candidate_idx[run_starts],
    )
    return _MatchingRuns(
        candidate_idx,
        doc_pos[run_starts],
        doc_pos[run_starts] + sizes,
        source_pos[run_starts] - source_starts[candidate_idx],
    )


def _cut_similar_spans(
    texts: _ShingledTexts,
    candidates: pa.RecordBatch,
    runs: _MatchingRuns,
    config: PassageSearchConfig,
) -> pa.Table:
    """Mark each candidate's similar spans as removed in ``texts`` and return them.

    Candidates with the most shared shingles go first. Those already fully removed are skipped.
    """
    (starts, lengths), (source_shingles, source_lengths) = texts.spans(
        candidates
    ), _unpack_shingles(candidates)
    source, first, source_first = _columns_to_numpy(
        candidates, "source first their_first"
    )
    source_starts = start_offsets(source_lengths)
    shifts = candidates["shifts"]
    matched_idx, first_run, run_count = np.unique(
        runs.meeting, return_index=True, return_counts=True
    )
    low = runs.start[first_run]
    high = runs.end[first_run + run_count - 1]
    shared_counts = np.add.reduceat(runs.end - runs.start, first_run)
    order = np.lexsort(
        (
            source_first[matched_idx],
            first[matched_idx],
            source[matched_idx],
            -shared_counts,
        )
    )
    order = order[(high - low)[order] >= config.shingles]
    ranked_candidates = np.column_stack(
        [matched_idx, low, high, run_count, runs.theirs[first_run]]
    )[order]

    removed_spans = []
    for candidate_idx, low, high, run_count, source_pos in ranked_candidates.tolist():
        if not texts.uncut[low:high].any():
            continue
        spans = [(low, high, source_pos)]
        if run_count > 1:
            start, offset = (
                starts[candidate_idx],
                first[candidate_idx] - source_first[candidate_idx],
            )
            doc_slice = slice(start, start + lengths[candidate_idx])
            similar = find_similar_spans(
                texts.shingles[doc_slice],
                source_shingles[source_starts[candidate_idx] :][
                    : source_lengths[candidate_idx]
                ],
                shifts[candidate_idx].values.to_numpy() - offset,
                texts.uncut[doc_slice],
                config.shingles,
                config.similarity,
            )
            spans = [
                (start + left, start + right, left - shift)
                for left, right, shift in similar
            ]
        for left, right, source_pos in spans:
            texts.uncut[left:right] = False
            removed_spans.append(
                (
                    candidate_idx,
                    left,
                    right - left,
                    source_first[candidate_idx] + source_pos,
                )
            )

    candidate_idx, doc_pos, sizes, source_pos = (
        np.array(removed_spans, np.int64).reshape(-1, 4).T
    )
    locations = texts.places(doc_pos)
    extent = {
        "end": locations["first"] + sizes,
        "shift": locations["first"] - source_pos,
    }
    return _build_table(
        FINDINGS_SCHEMA,
        RowKind.CUT,
        **locations,
        **extent,
        source=source[candidate_idx]
    )


def _find_unmatched_passages(
    texts: _ShingledTexts, colliding: pa.RecordBatch, runs: _MatchingRuns, width: int
) -> pa.Table:
    is_unmatched = np.zeros(len(texts.shingles), bool)
    is_unmatched[ranges(*texts.spans(colliding))] = True
    is_unmatched[
        ranges(runs.start, np.maximum(runs.end - runs.start - width + 1, 0))
    ] = False
    starts = np.flatnonzero(is_unmatched)
    hashes = passage_sums(
        splitmix64(texts.shingles.astype(np.uint64)), starts, width
    ).view(np.int64)
    is_query = passage_sums(texts.uncut, starts, width) > 0
    return _build_table(
        FINDINGS_SCHEMA,
        RowKind.PASSAGE,
        **texts.places(starts),
        hash=hashes,
        asks=is_query
    )


def _find_boundary_shingles(
    texts: _ShingledTexts,
    candidates: pa.RecordBatch,
    runs: _MatchingRuns,
    config: PassageSearchConfig,
) -> pa.Table:
    """Return the shingle on each side of every run that overlaps only its outermost word."""
    step = max(config.shingle_words - 1, 1)
    doc_idx = np.searchsorted(texts.ends, runs.start, "right")
    before = np.maximum(runs.start - step, texts.starts[doc_idx])
    after = np.minimum(runs.end + step, texts.ends[doc_idx]) - 1
    is_outside = np.append(before < runs.start, after >= runs.end)
    positions = np.append(before, after)[is_outside]
    source = np.tile(candidates["source"].to_numpy()[runs.meeting], 2)[is_outside]
    hashes = splitmix64(
        splitmix64(source.view(np.uint64)) + texts.shingles[positions]
    ).view(np.int64)
    return _build_table(
        FINDINGS_SCHEMA,
        RowKind.DEPARTURE,
        **texts.places(positions),
        hash=hashes,
        asks=texts.uncut[positions]
    )


def find_best_matches(batch: pa.RecordBatch, config: PassageSearchConfig) -> pa.Table:
    """Within each tile, find the best earlier match for each passage around a query's boundary.

    Query rows have ``asks`` set. Candidates are ranked by overlap with the passage, with ties
    broken by overlap with the query's full context. The ``shared`` score encodes both.
    """
    batch = batch.sort_by(
        [(name, "ascending") for name in ("tile", "asks", "doc", "first")]
    )
    tile, doc, lookback, first, size = _columns_to_numpy(
        batch, "tile doc back first size"
    )
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    width = config.shingles
    shingles, lengths = _unpack_shingles(batch)
    # Each row is centered on its boundary shingle and padded with -1 beyond the text.
    contexts = np.full((len(batch), 2 * width - 1), -1)
    contexts[
        np.arange(len(batch)).repeat(lengths), ranges(width - 1 - lookback, lengths)
    ] = shingles
    offsets = np.linspace(0, width - 1, _RANKED_PASSAGES)[:, None]
    positions = np.arange(2 * width - 1)
    passage_weight = 2 * width
    weights = 1.0 + passage_weight * (
        (offsets <= positions) & (positions < offsets + width)
    )

    matches = [np.empty((4, 0), np.int64)]
    match_masks = [np.empty((0, len(positions)), bool)]
    starts = np.flatnonzero(np.diff(tile)) + 1
    for start, end in zip([0, *starts], [*starts, len(batch)]):
        n_candidates = end - start - np.count_nonzero(is_query[start:end])
        if (
            not n_candidates
            or start + n_candidates == end
            or doc[start] >= doc[end - 1]
        ):
            continue
        codes, distinct = pd.factorize(contexts[start:end].ravel())
        codes = codes.reshape(end - start, -1)
        has_shingle = np.zeros((len(distinct), n_candidates), bool)
        has_shingle[codes[:n_candidates], np.arange(n_candidates)[:, None]] = True
        has_shingle[distinct == -1] = False
        n_earlier = np.searchsorted(
            doc[start : start + n_candidates], doc[start + n_candidates : end]
        )
        for query_idx in n_candidates + np.flatnonzero(n_earlier):
            scores = (
                weights
                @ has_shingle[codes[query_idx], : n_earlier[query_idx - n_candidates]]
            )
            best_scores = scores.max(axis=1)
            eligible = np.flatnonzero(
                best_scores // passage_weight
                >= _RANKED_SHARE * config.similarity * width
            )
            match_idx = start + scores.argmax(axis=1)[eligible]
            matches.append(
                [
                    np.full(len(eligible), start + query_idx),
                    match_idx,
                    eligible,
                    best_scores[eligible].astype(int),
                ]
            )
            match_masks.append(
                has_shingle[codes[query_idx], match_idx[:, None] - start]
            )

    matches = np.hstack(matches)
    outside_counts = np.array([first - lookback, size - first + lookback - lengths])
    is_viable = _could_be_similar(
        contexts[matches[0]],
        np.vstack(match_masks),
        outside_counts[:, matches[0]],
        config,
    )
    query_idx, match_idx, passage_idx, scores = matches[:, is_viable]
    query_rows = batch.take(query_idx)
    match_rows = batch.take(match_idx)
    columns = (
        query_rows["doc"],
        match_rows["doc"],
        query_rows["hash"],
        query_rows["first"],
        match_rows["first"],
    )
    return pa.table([*columns, passage_idx, scores], schema=BEST_MATCHES_SCHEMA)


def _could_be_similar(
    contexts: np.ndarray,
    is_matched: np.ndarray,
    outside_counts: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Check whether any span at each row's boundary could reach the similarity threshold.

    This is an upper bound: the shingles before and after the context (``outside_counts``) all count
    as matched, and a shingle missing from the candidate is penalized only once. A span may end just
    before the boundary.
    """
    order = np.argsort(contexts, axis=1, kind="stable")
    is_first = np.ones(contexts.shape, bool)
    np.put_along_axis(
        is_first, order[:, 1:], np.diff(np.take_along_axis(contexts, order, 1)) != 0, 1
    )
    gain = 1 - config.similarity
    min_length = max(config.shingles - config.shingle_words, 1)
    scores = np.where(is_matched, gain, -config.similarity * is_first)
    prefix_sums = np.cumulative_sum(scores, axis=1, include_initial=True)
    prefix_sums[:, 0] -= gain * outside_counts[0]
    prefix_sums[:, -1] += gain * outside_counts[1]
    start_sums = np.where(contexts >= 0, prefix_sums[:, :-1], np.inf)
    end_sums = np.where(contexts >= 0, prefix_sums[:, 1:], -np.inf)[:, min_length - 1 :]
    running_min = np.minimum.accumulate(start_sums, axis=1)[:, : end_sums.shape[1]]
    return (end_sums >= running_min - ROUNDING_TOLERANCE).any(axis=1)


def _columns_to_numpy(rows: pa.RecordBatch, names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy().astype(np.int64) for name in names.split()]


def _unpack_shingles(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.binary_length(rows["shingles"]).to_numpy().astype(np.int64)
    return (
        unpack(rows["shingles"], SHINGLE_DTYPE),
        sizes // np.dtype(SHINGLE_DTYPE).itemsize,
    )


def _build_table(schema: pa.Schema, kind: RowKind, **columns: object) -> pa.Table:
    """Build a table of rows of one kind, filling unused columns with nulls."""
    count = len(columns["doc"])
    columns["kind"] = np.full(count, kind.value)
    return pa.table(
        {f.name: columns.get(f.name, pa.nulls(count)) for f in schema}
    ).cast(schema)

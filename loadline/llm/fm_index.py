"""A bidirectional FM-index over one vocabulary shard, with batched search.

Words are concatenated into a cyclic text, each preceded by a delimiter. A match is a suffix array
interval, tracked in both the text and its reverse so it can be extended in either direction (Lam et
al., 2009). For one error, the search schemes of Kucherov, Salikhov and Tsur (2016) reduce to two:
match one half exactly from the middle outwards, then reverse direction and search the other half.
"""

from typing import NamedTuple

import numpy as np

RIGHTWARDS, LEFTWARDS = 1, -1

_DELIMITER = 0


class _Matches(NamedTuple):
    """Suffix array intervals for each ``query``, matched up to position ``at``.

    Each spans ``size`` ranks, starting at ``low``, and at ``mirror_low`` in the opposite index.
    """

    query: np.ndarray
    at: np.ndarray
    low: np.ndarray
    mirror_low: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray) -> "_Matches":
        return _Matches(*(column[selector] for column in self))


class _BwtIndex:
    """A Burrows-Wheeler index that prepends symbols to matches by backward search.

    The BWT is stored as a wavelet matrix: a cumulative count of zeros for each symbol bit.
    """

    def __init__(
        self, text: np.ndarray, word_ids: np.ndarray, alphabet_size: int
    ) -> None:
        suffix_array = _sorted_rotations(text)
        self.owners = word_ids[suffix_array]
        self.levels = []
        bwt = text[suffix_array - 1]
        for bit in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            is_zero = (bwt >> bit) & 1 == 0
            self.levels.append((bit, np.cumulative_sum(is_zero, include_initial=True)))
            bwt = np.concatenate([bwt[is_zero], bwt[~is_zero]])
        symbols, first_idx, counts = np.unique(
            bwt, return_index=True, return_counts=True
        )
        self.to_rank = np.zeros(alphabet_size, np.int64)
        self.to_rank[symbols] = np.cumsum(counts) - counts - first_idx

    def extend(self, matches: _Matches, symbol: np.ndarray) -> _Matches:
        """Extend each match by its given symbol. The resulting interval may be empty."""
        low = matches.low
        high = matches.low + matches.size
        num_smaller = 0
        for bit, zeros in self.levels:
            is_one = (symbol >> bit) & 1 == 1
            zeros_low = zeros[low]
            zeros_high = zeros[high]
            num_smaller = num_smaller + is_one * (zeros_high - zeros_low)
            low = np.where(is_one, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(is_one, zeros[-1] + high - zeros_high, zeros_high)
        return matches._replace(
            low=low + self.to_rank[symbol],
            mirror_low=matches.mirror_low + num_smaller,
            size=high - low,
        )

    def branch(self, matches: _Matches) -> tuple[_Matches, np.ndarray]:
        """Return every one-symbol extension that occurs in the text, and the symbols added."""
        parent, symbol = np.arange(len(matches.low)), np.zeros(
            len(matches.low), np.int64
        )
        low, high = matches.low, matches.low + matches.size
        for bit, zeros in self.levels:
            low, high = (
                np.append(zeros[bound], zeros[-1] + bound - zeros[bound])
                for bound in (low, high)
            )
            parent, symbol = np.tile(parent, 2), np.append(symbol, symbol | 1 << bit)
            parent, symbol, low, high = (
                array[low < high] for array in (parent, symbol, low, high)
            )
        return self.extend(matches.take(parent), symbol), symbol


class VocabularyIndex:
    """An index over the distinct ``words[indexed_ids]``, searchable with any of ``words``."""

    def __init__(self, words: list[str], indexed_ids: np.ndarray) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        alphabet, codes = np.unique(code_points, return_inverse=True)
        self.symbols = np.insert(
            codes + 1, np.append(0, np.cumsum(lengths)), _DELIMITER
        )
        self.starts = np.cumsum(lengths + 1) - lengths

        word_ids = np.arange(len(words)).repeat(lengths + 1)
        is_indexed = np.isin(word_ids, indexed_ids)
        text = self.symbols[:-1][is_indexed]
        shifted = self.symbols[1:][is_indexed]
        word_ids = word_ids[is_indexed]
        self.sides = {
            LEFTWARDS: _BwtIndex(text, word_ids, len(alphabet) + 1),
            RIGHTWARDS: _BwtIndex(shifted[::-1], word_ids[::-1], len(alphabet) + 1),
        }

    def within_one_edit(
        self, queries: np.ndarray, split_offsets: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with the indexed words reachable by one substitution or deletion.

        Each query is split just before its offset in ``split_offsets``. The edit falls on the
        ``direction`` side, and the other side must match exactly. An insertion is equivalent to a
        deletion from the other word.
        """
        pivot = self.starts[queries] + split_offsets - (direction == LEFTWARDS)
        zeros = np.zeros(len(queries), np.int64)
        size = zeros + len(self.sides[direction].owners)
        seeds = self._exactly(
            _Matches(np.arange(len(queries)), pivot, zeros, zeros, size), -direction
        )
        flipped = _Matches(
            seeds.query,
            pivot[seeds.query] - direction,
            seeds.mirror_low,
            seeds.low,
            seeds.size,
        )
        matches = _concat_matches(self._with_one_error(flipped, direction))
        return queries[matches.query], self.sides[direction].owners[matches.low]

    def _exactly(self, matches: _Matches, direction: int) -> _Matches:
        """Extend matches exactly along their queries, up to and including the next delimiter."""
        complete = [matches.take(slice(0))]
        while len(matches.at):
            symbol = self.symbols[matches.at + direction]
            matches = self.sides[direction].extend(
                matches._replace(at=matches.at + direction), symbol
            )
            complete.append(matches.take((matches.size > 0) & (symbol == _DELIMITER)))
            matches = matches.take((matches.size > 0) & (symbol != _DELIMITER))
        return _concat_matches(complete)

    def _with_one_error(self, exact: _Matches, direction: int) -> list[_Matches]:
        """Apply one edit at a word's first mismatch with the query, then match the rest exactly."""
        complete, edited = [], [exact.take(slice(0))]
        while len(exact.at):
            matches, symbol = self.sides[direction].branch(
                exact._replace(at=exact.at + direction)
            )
            expected = self.symbols[matches.at]
            is_mismatch = (expected != _DELIMITER) & (symbol != expected)
            is_deletion = is_mismatch & (
                symbol == self.symbols.take(matches.at + direction, mode="clip")
            )
            after_deletion = matches._replace(at=matches.at + direction)
            complete.append(after_deletion.take(is_deletion & (symbol == _DELIMITER)))
            edited.append(after_deletion.take(is_deletion & (symbol != _DELIMITER)))
            edited.append(matches.take(is_mismatch & (symbol != _DELIMITER)))
            exact = matches.take((expected != _DELIMITER) & (symbol == expected))
        return [*complete, self._exactly(_concat_matches(edited), direction)]


def _concat_matches(parts: list[_Matches]) -> _Matches:
    return _Matches(*map(np.concatenate, zip(*parts)))


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Sort rotations by prefix doubling. The words are distinct, so no two rotations are equal."""
    ranks, width = text, 1
    while True:
        pairs = ranks * (ranks.max() + 1) + np.roll(ranks, -width)
        distinct, ranks = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(text):
            return np.argsort(ranks)
        width *= 2

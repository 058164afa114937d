"""Test spelling variant detection against a brute-force comparison of all words."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from loadline.llm import spelling
from loadline.llm.fm_index import LEFTWARDS, RIGHTWARDS, VocabularyIndex
from loadline.session import SLICE_ROWS
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    lower,
    with_colliding_columns,
)
from tests.support import make_df, settings, collect_sorted_tuples


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:pos] + b[pos + 1 :] == a for pos in range(len(b)))


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected variant rows using a symmetric-delete index.

    Words one edit apart always share a key: either one of the words or a single-character deletion.
    """
    deletion_index = defaultdict(set)
    for word in counts:
        for pos in range(len(word) + 1):
            deletion_index[word[:pos] + word[pos + 1 :]].add(word)
    neighbors = defaultdict(set)
    for a, b in (
        pair
        for words in deletion_index.values()
        for pair in itertools.permutations(words, 2)
    ):
        if is_near(a, b):
            neighbors[a].add(b)
    top_neighbor = {
        word: min(others, key=lambda o: (-counts[o], o))
        for word, others in neighbors.items()
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def vocabulary(spark, counts: dict[str, int]):
    return make_df(spark, "word string, n long", counts.items()).repartition(3)


@hypothesis_settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("ab\0é😀", min_size=1, max_size=5), min_size=1, unique=True),
    st.data(),
)
def test_bidirectional_search_finds_all_substitutions_and_deletions(words, data):
    indexed_ids = data.draw(st.sets(st.sampled_from(range(len(words))), min_size=1))
    index = VocabularyIndex(words, np.array(list(indexed_ids)))
    actual = set()
    split_points = np.array([data.draw(st.integers(0, len(word))) for word in words])
    for direction in (LEFTWARDS, RIGHTWARDS):
        actual.update(
            zip(*index.within_one_edit(np.arange(len(words)), split_points, direction))
        )
    pairs = itertools.product(range(len(words)), indexed_ids)
    candidate_pairs = ((q, w) for q, w in pairs if len(words[q]) >= len(words[w]))
    assert actual == {(q, w) for q, w in candidate_pairs if is_near(words[q], words[w])}


@pytest.fixture(scope="module")
def dense() -> dict[str, int]:
    """Word counts over a small alphabet, with many ties. A third of words share a long prefix."""
    rng = random.Random(1)
    stems = ["".join(rng.choices("abÿ", k=rng.randint(1, 7))) for _ in range(900)]
    words = [*stems[:600], *(f"internationa{stem}" for stem in stems[600:])]
    return {word: 3 * 2 ** rng.randrange(9) for word in words}


def test_edit_neighbors_match_brute_force(spark, dense):
    expected = sorted(
        pair for pair in itertools.permutations(dense, 2) if is_near(*pair)
    )
    assert (
        collect_sorted_tuples(
            spelling.find_edit_neighbors(vocabulary(spark, dense)), "word", "other"
        )
        == expected
    )


@pytest.mark.parametrize("shard_words", [40, 65536])
def test_variant_groups_are_independent_of_shard_size(spark, dense, shard_words):
    with settings(spark, {SLICE_ROWS: shard_words}):
        assert collect_sorted_tuples(
            spelling.group_variants(vocabulary(spark, dense))
        ) == reference_variants(dense)


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"x" * length: 2**length for length in range(5, 40)} | {
        "xxxxy": 17,
        "xxxxz": 16,
    }
    actual = {
        row[0]: row[1:3]
        for row in collect_sorted_tuples(
            spelling.group_variants(vocabulary(spark, counts))
        )
    }
    assert actual["xxxxz"] == ("xxxxx", "x" * 39) and actual["xxxxy"] == (None, "xxxxy")


def test_sums_duplicate_words_and_drops_null_or_non_positive_counts(spark):
    rows = [
        ("colour", 3),
        ("color", 10),
        ("colour", 100),
        ("colour", None),
        ("color", 10),
    ]
    rows += [
        ("gray", 0),
        ("grey", 0),
        ("tire", -1),
        ("tyre", -1),
        ("colors", None),
        (None, 5),
    ]
    assert collect_sorted_tuples(
        spelling.group_variants(make_df(spark, "word string, n int", rows))
    ) == [
        ("color", "colour", "colour", 20, 1, 103),
        ("colour", None, "colour", 103, 1, None),
    ]


def test_counts_words_in_edge_case_documents_without_truncation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        LONG_ROW,
        *[(1, "ÉCOLE école Ecole, écoles×2 ecole2 İcole")] * 3,
    ]
    rows += [(2, "q" * 1_000_000), (3, f"{'z' * 3000} {'z' * 2999}")] * 3
    tokenized_docs = (re.findall("[A-Za-zÀ-ÿ]+", lower(text)) for _, text in rows)
    counts = Counter(itertools.chain.from_iterable(tokenized_docs))
    counts = {
        word: n for word, n in counts.items() if 5 <= len(word) < 10**6 and n >= 3
    }
    word_counts_df = spelling.count_words(
        spelling.extract_word_occurrences(
            with_colliding_columns(documents(spark, rows))
        )
    )
    expected = [
        *reference_variants(counts),
        ("q" * 10**6, None, "q" * 10**6, 3, 0, None),
    ]
    assert collect_sorted_tuples(
        spelling.group_variants(with_colliding_columns(word_counts_df))
    ) == sorted(expected)


def test_empty_table_has_no_words(spark):
    word_counts_df = spelling.count_words(
        spelling.extract_word_occurrences(documents(spark, []))
    )
    assert spelling.group_variants(word_counts_df).isEmpty()

"""Tests for repeated passage detection against a brute-force reference."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from loadline.llm import compact_windows, queries, substrings
from loadline.llm.arrays import splitmix64
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import records, read_stored_rows


def generate_unique_words(seed: int, length: int) -> list[str]:
    return [f"{word}{seed}" for word in generate_text(seed, length).split()]


def embed_passage(seed: int, passage: list[str]) -> str:
    return " ".join(
        generate_unique_words(seed, seed % 70)
        + passage
        + generate_unique_words(-seed, seed % 40)
    )


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def tree_nodes(values: list[int], left: int, right: int, min_size: int) -> list[tuple]:
    if right - left < min_size:
        return []
    root = min(range(left, right), key=values.__getitem__)
    descendants = tree_nodes(values, left, root, min_size) + tree_nodes(
        values, root + 1, right, min_size
    )
    return [(left, root, right), *descendants]


@hypothesis_settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1), st.integers(2, 8)
)
def test_cartesian_nodes_match_recursive_reference(texts, min_size):
    values = sum(texts, [])
    ends = np.cumsum([len(text) for text in texts]).tolist()
    expected = [
        n for a, b in zip([0, *ends], ends) for n in tree_nodes(values, a, b, min_size)
    ]
    actual = compact_windows.cartesian_nodes(
        np.array(values), np.diff([0, *ends]), min_size
    )
    assert sorted(map(tuple, actual.T.tolist())) == sorted(expected)


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(1, 30), max_size=40), min_size=1))
def test_band_signature_is_independent_of_surrounding_text(texts):
    config = substrings.PassageSearchConfig(
        words=6, shingle_words=1, bands=1, hashes_per_band=3
    )

    def compute_signatures(batch: list[list[int]]) -> list[tuple]:
        hashes = splitmix64(np.array(sum(batch, []), np.uint64))
        (band,) = compact_windows.band_windows(
            hashes, np.array(list(map(len, batch))), config
        )
        return [
            (pos, sig) for sig, _, first, end in zip(*band) for pos in range(first, end)
        ]

    starts = itertools.accumulate(map(len, texts), initial=0)
    assert compute_signatures(texts) == [
        (start + pos, compute_signatures([text[pos : pos + 6]])[0][1])
        for start, text in zip(starts, texts)
        for pos in range(len(text) - 5)
    ]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    texts = []
    for seed in range(1000, 1030):
        # Earlier documents contain fragments of the passage, so its MinHashes match them first.
        passage = generate_unique_words(seed, 50 + seed % 5)
        texts += [passage[:40], passage[12:], passage, passage]
    texts += [generate_unique_words(2000, 80)] * 40 + [
        generate_unique_words(2001, 49)
    ] * 3
    for seed in range(3000, 3060):
        passage, replacement = (
            generate_unique_words(seed, 56),
            [["new"], [], ["new", "too"]][seed % 3],
        )
        if len(replacement) == 2:
            replacement[1] = passage[28]
        texts += [passage, passage[:28] + replacement + passage[29:]]
    docs = {
        doc_id: embed_passage(doc_id + 1, passage)
        for doc_id, passage in enumerate(texts)
    }
    return docs | {
        500: "a b c " * 60,
        501: "b c a " * 40,
        502: " ".join(generate_unique_words(9999, 60) * 2),
    }


@pytest.fixture(scope="module")
def passages(spark, corpus) -> list[dict]:
    return records(
        substrings.find_repeated_passages(documents(spark, list(corpus.items())))
    )


def test_finds_all_exact_duplicate_passages(corpus, passages):
    covered, first_doc_ids = defaultdict(set), {}
    for row in passages:
        covered[row["doc_id"]].update(range(row["start"], row["end"]))
    for doc_id, text in sorted(corpus.items()):
        words = split_words(text)
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                assert covered[doc_id] >= set(range(start, start + 50)), (doc_id, start)


def test_reported_passages_are_similar_to_earlier_source(corpus, passages):
    for row in passages:
        assert row["source_id"] < row["doc_id"]
        passage_words = split_words(corpus[row["doc_id"]])[row["start"] : row["end"]]
        source_words = split_words(corpus[row["source_id"]])[row["source_start"] :]
        assert len(passage_words) >= 50
        for i in range(len(passage_words) - 49):
            a = shingles(passage_words[i : i + 50])
            b = shingles(source_words[i : i + 50])
            assert len(a & b) / len(a | b) >= 0.8


def test_finds_most_duplicates_with_single_word_edit(passages):
    flagged = {row["doc_id"] for row in passages}
    assert len(flagged & set(range(164, 283, 2))) >= 57
    assert not flagged & {160, 161, 162, 502, *range(163, 283, 2)}


def test_finds_near_duplicates_despite_earlier_decoys_for_every_shingle(spark):
    originals = [generate_unique_words(seed, 56) for seed in range(4000, 4030)]
    edits = [lambda word: ["new"], lambda word: [], lambda word: ["new", word]]
    copies = [p[:28] + edits[n % 3](p[28]) + p[29:] for n, p in enumerate(originals)]
    # Padding with one repeated word leaves few distinct shingles, so the target shingle becomes
    # the MinHash whenever its hash is low.
    phrases = sorted(phrase for passage in originals for phrase in shingles(passage))
    decoys = [[f"x{n}"] * 50 + list(phrase) for n, phrase in enumerate(phrases * 2)]
    rows = [(-n - 1, " ".join(words)) for n, words in enumerate(decoys)]
    rows += [
        (n, embed_passage(n + 1, passage))
        for n, passage in enumerate(originals + copies)
    ]
    matches = records(substrings.find_repeated_passages(documents(spark, rows)))
    pairs = {(row["doc_id"], row["source_id"]) for row in matches}
    assert pairs <= {(n + 30, n) for n in range(30)} and len(pairs) >= 29


def jaccard(left: list[str], right: list[str]) -> float:
    a, b = shingles(left), shingles(right)
    return len(a & b) / len(a | b)


def repeated_words(words: list[str], source: list[str]) -> set[int]:
    """Return the positions in `words` covered by a near-duplicate of a span in `source`.

    Both spans must have at least 50 words and share their first and last shingles.
    """
    position_pairs = itertools.product(range(len(words) - 4), range(len(source) - 4))
    matches = [
        (i, j) for i, j in position_pairs if words[i : i + 5] == source[j : j + 5]
    ]
    covered = set()
    for (i, j), (k, m) in itertools.product(matches, reversed(matches)):
        if min(k - i, m - j) >= 45 and not covered.issuperset(range(i, k + 5)):
            if jaccard(words[i : k + 5], source[j : m + 5]) >= 0.8:
                covered.update(range(i, k + 5))
    return covered


def get_removed_words(spark, texts: list[str]) -> dict[int, set[int]]:
    removed = defaultdict(set)
    for row in records(
        substrings.find_repeated_passages(documents(spark, list(enumerate(texts))))
    ):
        removed[row["doc_id"]].update(range(row["start"], row["end"]))
    return removed


def test_removes_entire_long_passage_despite_multi_word_edit(spark):
    # (passage length, edit position, words deleted, words inserted)
    edits = [
        (58, 28, 2, 2),
        (80, 40, 2, 2),
        (100, 47, 6, 6),
        (200, 170, 3, 3),
        (200, 8, 4, 4),
    ]
    edits += [
        (90, 44, 2, 5),
        (90, 44, 4, 0),
        (150, 130, 0, 6),
        (57, 28, 2, 2),
        (80, 35, 9, 9),
    ]
    passages = []
    for seed, (length, pos, deleted, inserted) in enumerate(edits * 3, 5000):
        passage = generate_unique_words(seed, length)
        passages += [
            passage,
            passage[:pos]
            + [f"new{n}" for n in range(inserted)]
            + passage[pos + deleted :],
        ]
    texts = [embed_passage(n + 1, passage) for n, passage in enumerate(passages)]
    copy_ids = range(1, len(texts), 2)
    expected = {
        n: repeated_words(split_words(texts[n]), split_words(texts[n - 1]))
        for n in copy_ids
    }
    assert sum(len(expected[n]) == len(passages[n]) for n in copy_ids) == 24
    removed = get_removed_words(spark, texts)
    assert sum(removed[n] != expected.get(n, set()) for n in range(len(texts))) == 0


def test_finds_near_duplicates_of_repetitive_passages(spark):
    passages = []
    for seed in range(6000, 6040):
        passage = generate_unique_words(seed, 22) * 3
        passages += [passage, passage[:33] + ["new"] + passage[34:]]
    passages += [
        generate_unique_words(6100, 22) * 3,
        generate_unique_words(6100, 22) * 2000,
        ["a"] * 20_000,
        ["a"] * 30_000,
    ]
    removed = get_removed_words(spark, [" ".join(passage) for passage in passages])
    assert (
        sum(removed[n] != set(range(len(p) * (n % 2))) for n, p in enumerate(passages))
        == 0
    )


def generate_templated_texts(count: int) -> list[str]:
    """Generate texts from a ten-slot template with six possible phrases per slot."""
    rng = random.Random(1)
    phrases = [
        [" ".join(generate_unique_words(8000 + 6 * slot + n, 9)) for n in range(6)]
        for slot in range(10)
    ]
    return [" ".join(map(rng.choice, phrases)) for _ in range(count)]


def test_comparisons_scale_roughly_linearly_on_templated_texts(spark, monkeypatch):
    comparison_counts = []
    original_compared = substrings._compared

    def spy_compared(candidates_df, *args):
        comparison_counts.append(
            candidates_df.filter("their_first is not null").count()
        )
        return original_compared(candidates_df, *args)

    monkeypatch.setattr(substrings, "_compared", spy_compared)
    for count in (1000, 2000):
        get_removed_words(spark, generate_templated_texts(count))
    assert sum(comparison_counts[2:]) < 2.5 * sum(
        comparison_counts[:2]
    ), comparison_counts


def test_recall_against_brute_force_on_near_duplicate_clusters(spark):
    rng, texts, expected = random.Random(2), [], []
    for seed in range(9000, 9012):
        cluster = [generate_unique_words(seed, 64)]
        while len(cluster) < 9:
            variant = list(rng.choice(cluster))
            for pos in rng.sample(range(60), rng.randint(1, 2)):
                variant[pos : pos + rng.randint(0, 2)] = [f"new{pos}"] * rng.randint(
                    0, 1
                )
            cluster.append(variant)
        rng.shuffle(cluster)
        texts += [" ".join(variant) for variant in cluster]
        for n, variant in enumerate(cluster):
            expected.append(
                set().union(*(repeated_words(variant, prev) for prev in cluster[:n]))
            )
    removed = get_removed_words(spark, texts)
    assert all(removed[n] <= positions for n, positions in enumerate(expected))
    n_removed = sum(map(len, removed.values()))
    n_expected = sum(map(len, expected))
    assert n_expected > 3000 and n_removed / n_expected >= 0.98, (n_removed, n_expected)


def test_finds_passage_matching_only_a_later_variant(spark):
    passages = []
    for seed in range(7000, 7100):
        first = generate_unique_words(seed, 56)
        second = first[:20] + ["two", "new"] + first[22:]
        third = second[:35] + ["more"] + second[36:]
        assert (
            jaccard(third, second)
            >= 0.8
            > max(jaccard(second, first), jaccard(third, first))
        )
        passages += [first, second, third]
    removed = get_removed_words(spark, [" ".join(passage) for passage in passages])
    assert (
        sum(removed[n] != set(range(56 * (n % 3 == 2))) for n in range(len(passages)))
        == 0
    )


def test_frequent_passage_is_reported_only_against_first_occurrence(passages):
    shared = [row for row in passages if 120 <= row["doc_id"] < 160]
    assert sorted((row["doc_id"], row["source_id"]) for row in shared) == [
        (doc_id, 120) for doc_id in range(121, 160)
    ]


def test_removes_repeats_and_preserves_other_data(spark):
    tail = " ".join(LONG_ROW[1].split()[-60:])
    rows = [
        *EDGE_CASE_ROWS,
        LONG_ROW,
        (1000, f"  Before\t{tail.replace('w', 'W')} \nafter  all\n"),
    ]
    rows += [(None, generate_text(906, 60)), (1001, LONG_ROW[1])]
    cleaned_df = substrings.remove_repeats(
        with_colliding_columns(documents(spark, rows))
    )
    assert_colliding_columns_preserved(cleaned_df)
    actual = records(cleaned_df)
    expected = [
        *EDGE_CASE_ROWS,
        LONG_ROW,
        (1000, "  Before\tafter  all\n"),
        (None, ""),
        (1001, ""),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    changed = {
        r["doc_id"]: (r["n_removed"], r["source_ids"])
        for r in actual
        if r["removed_spans"]
    }
    assert changed == {1000: (60, [999]), None: (60, [906]), 1001: (120_000, [999])}
    flagged_counts = Counter(row["doc_id"] for row in actual if row["shares_passage"])
    assert flagged_counts == {906: 2, 999: 1, 1000: 1, 1001: 1, None: 1}


def test_remove_repeats_handles_empty_input(spark):
    assert substrings.remove_repeats(documents(spark, [])).isEmpty()


def test_deduplicated_passages_query_removes_all_exact_duplicates(spark, larger_dir):
    actual = records(queries.deduplicated_passages(spark, str(larger_dir)))
    spans = {row["doc_id"]: row["removed_spans"] for row in actual}
    first_doc_ids = {}
    n_repeats = 0
    for row in sorted(
        read_stored_rows(larger_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        words, doc_id = split_words(row["text"]), row["doc_id"]
        for pos in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(words[pos : pos + 50])), doc_id)
                != doc_id
            ):
                n_repeats += 1
                assert any(
                    span["start"] <= pos <= span["end"] - 50 for span in spans[doc_id]
                )
    assert n_repeats > 0

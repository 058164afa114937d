"""Tests for token alignment against a reference that runs both tokenizers on each full document."""

import hashlib
import itertools
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from loadline.llm import queries, token_alignment, vocabularies
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import read_stored_rows, collect_sorted_tuples

PARTS = [*" \t\n\u00a0\u2003\u3000\x85'sa1.éЖ한漢ก😀"]
PARTS += ["  ", "the", " in", "<|endoftext|>", "<s>"]


@pytest.fixture(scope="module")
def both() -> list[vocabularies.Vocabulary]:
    return [vocabularies.load(name) for name in queries.ALIGNED_TOKENIZERS]


@pytest.fixture(scope="module")
def encode(both):
    """Return a function that encodes text as one list of (id, start, end) per vocabulary.

    Both lists are empty if either tokenization does not round-trip to the original bytes.
    """
    files = [
        str(Path(os.environ["TOKENIZER_DIR"], name))
        for name in queries.ALIGNED_TOKENIZERS
    ]
    a = tokenizers.Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_tables = [vocabulary.spellings.to_pylist() for vocabulary in both]

    def tokenize(text: str | None) -> list[list[tuple]]:
        token_ids = [
            a.encode(f" {text}", add_special_tokens=False).ids,
            b.encode(text or ""),
        ]
        token_bytes = [
            [table[n] for n in ids] for table, ids in zip(byte_tables, token_ids)
        ]
        if not text or any(
            b"".join(pieces) != f" {text}".encode() for pieces in token_bytes
        ):
            return [[], []]
        end_offsets = [
            list(itertools.accumulate(map(len, pieces))) for pieces in token_bytes
        ]
        return [
            list(zip(ids, [0, *ends], ends))
            for ids, ends in zip(token_ids, end_offsets)
        ]

    return tokenize


def reference_token_groups(a: list[tuple], b: list[tuple]) -> list[tuple[list, list]]:
    boundaries = {end for *_, end in a} & {end for *_, end in b}

    def split_at_boundaries(tokens: list[tuple]) -> list[list]:
        stops = [i + 1 for i, (*_, end) in enumerate(tokens) if end in boundaries]
        return [tokens[start:stop] for start, stop in zip([0, *stops], stops)]

    return list(zip(split_at_boundaries(a), split_at_boundaries(b)))


def reference_alignment(rows: list[tuple], encode) -> tuple[list[tuple], Counter]:
    doc_groups = [reference_token_groups(*encode(text)) for _, text in rows]
    doc_pairs = [
        [
            (x[0], y[0])
            for a, b in groups
            for x in a
            for y in b
            if x[1] < y[2] and y[1] < x[2]
        ]
        for groups in doc_groups
    ]
    counts = Counter(pair for pairs in doc_pairs for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    expected = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(pairs),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            ";".join(
                "|".join(",".join(str(t[0]) for t in s) for s in group)
                for group in groups
            ),
        )
        for (doc_id, _), groups, pairs in zip(rows, doc_groups, doc_pairs)
    ]
    return expected, counts


def test_vocabularies_map_token_ids_to_bytes(both):
    a, b = (vocabulary.spellings.to_pylist() for vocabulary in both)
    assert sorted(a[:256]) == b[3:259] == [bytes([byte]) for byte in range(256)]
    assert (a[262], a[198], a[50256]) == (
        b" the",
        b"\n",
        b"<|endoftext|>",
    ) and b" the" in b


@hypothesis_settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(both, encode, texts):
    encoder = vocabularies.JointEncoder(both)
    for _ in range(2):
        for side, (ids, counts) in enumerate(encoder.encode(pa.array(texts))):
            expected = [[token[0] for token in encode(text)[side]] for text in texts]
            assert (ids.tolist(), counts.tolist()) == (
                sum(expected, []),
                list(map(len, expected)),
            )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    mixed = [(n, "".join(rng.choices(PARTS, k=60))) for n in range(40)]
    # In a run of one letter, identical tokens from the two vocabularies can also overlap
    # without covering the same byte range.
    runs = [(100 + n, f"{'x' * (n % 3)}{'aoz.'[n % 4] * n} xaa") for n in range(40)]
    lossy_rows = [(200, "a ▁ b"), (201, "▁")]
    return [
        *EDGE_CASE_ROWS,
        LONG_ROW,
        *mixed,
        *runs,
        *lossy_rows,
        (202, generate_text(1, 50) + " "),
        (203, " "),
    ]


@pytest.mark.parametrize(
    "broadcast_pairs", [0, 200, token_alignment.MAX_BROADCAST_PAIRS]
)
def test_all_columns_match_reference_alignment(
    spark, both, encode, rows, broadcast_pairs
):
    docs_df = with_colliding_columns(documents(spark, rows))
    actual = collect_sorted_tuples(
        token_alignment.align_documents(docs_df, *both, broadcast_pairs)
    )
    assert Counter(actual) == Counter(reference_alignment(rows, encode)[0])
    assert {(n, 0, 0, 0, 0, 0, 0, "") for n in (200, 201, 900, 901)} <= set(actual)


def test_counts_each_token_pair_once_per_document(spark, both, encode, rows):
    actual = collect_sorted_tuples(
        token_alignment.count_token_pairs(documents(spark, rows), *both)
    )
    assert actual == sorted(
        (*pair, n) for pair, n in reference_alignment(rows, encode)[1].items()
    )


def test_maps_each_token_to_most_frequently_aligned_token(spark, both, encode, rows):
    counts_by_token, expected = {}, []
    for (a_id, b_id), count in sorted(reference_alignment(rows, encode)[1].items()):
        counts_by_token.setdefault(a_id, Counter())[b_id] = count
    for a_id, counts in counts_by_token.items():
        ((b_id, count),) = counts.most_common(1)
        expected.append((a_id, b_id, count, count / counts.total(), len(counts)))
    assert (
        collect_sorted_tuples(
            token_alignment.build_token_mapping(documents(spark, rows), *both)
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_yields_zero_counts(spark, both, rows):
    aligned_df = token_alignment.align_documents(documents(spark, rows), *both)
    assert collect_sorted_tuples(aligned_df) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_tokenizer_alignment_query_hashes_token_groups(spark, encode, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in reference_alignment(rows, encode)[0]
    ]
    assert collect_sorted_tuples(
        queries.tokenizer_alignment(spark, str(sample_dir))
    ) == sorted(expected)

"""Test winnowing-based decontamination against a brute-force comparison of all windows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from loadline.llm import decontamination, rows
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    lower,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df, records, collect_sorted_tuples


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def benchmark(spark, items: list[tuple]):
    return make_df(spark, "item_id long, text string", items)


def assert_matches_brute_force(
    spark, docs: list[tuple], items: list[tuple], **options
) -> None:
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    input_dfs = documents(spark, docs), benchmark(spark, items)
    actual = records(decontamination.find_contamination(*input_dfs, **options))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(docs)
    assert {row["contaminated"] for row in actual} == {False, True}
    for row in actual:
        words, hit_positions, matched_ids = tokenize(row["text"]), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        spans = [(span["start"], span["end"]) for span in row["hit_spans"]]
        assert [pos for span in spans for pos in range(*span)] == sorted(hit_positions)
        assert all(end not in hit_positions for _, end in spans)
        summary = row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]
        assert summary == (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
            bool(hit_positions),
        )


def test_finds_shared_windows_at_any_offset(spark):
    item = generate_text(1, 30).split()
    filler = generate_text(2, 1100).split()
    offsets = range(495, 520)
    docs = [
        (pos, " ".join(filler[:pos] + item[pos % 20 :][:10] + filler[pos:]))
        for pos in offsets
    ]
    docs += [
        (1, " ".join(item[:9])),
        (2, "(" + "-, ".join(item).replace("w", "W")),
        *EDGE_CASE_ROWS,
    ]
    docs += [(999, f"{LONG_ROW[1]} {' '.join(item[5:15])}")]
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[:12])),
        (9, generate_text(907, 70)),
    ]
    items += [(3, None), (4, "?!"), (None, generate_text(908, 80))]
    assert_matches_brute_force(spark, docs, items)


@pytest.mark.parametrize("gram", [3, 10])
def test_matches_short_and_repetitive_items_without_broadcast(spark, monkeypatch, gram):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", -1)
    rng = random.Random(gram)

    def make_text(length: int, letters: str = "ab") -> str:
        return " ".join(rng.choices(letters, k=length))

    items = [(n, make_text(n)) for n in (6, 7, 9, 10, 11, 25)] + [
        (1, "Z"),
        (2, "c c"),
        (30, "a " * 12),
    ]
    docs = [(n, make_text(n, "ab" if n % 3 else "aaabbbcz")) for n in range(60)]
    assert_matches_brute_force(spark, docs + EDGE_CASE_ROWS, items, gram=gram)


def test_short_items_do_not_add_scans_or_reduce_full_window_winnowing_width(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lengths = (1, 2, 4, 5, 8, 10)
    docs = documents(
        spark,
        [(n, f"{generate_text(50 + n, 40)} {generate_text(n, n)}") for n in lengths],
    )
    items = benchmark(spark, [(n, generate_text(n, n)) for n in lengths])
    result_df = decontamination.find_contamination(
        docs.mapInArrow(count_rows, docs.schema), items
    )
    assert rows_read.value == len(lengths)
    assert all(row["doc_id"] in row["item_ids"] for row in records(result_df))
    configs = decontamination._build_winnowing_configs(lengths, window=10, gram=5)
    assert (configs[0].lengths, configs[0].width) == ((10,), 6)


def test_winnowing_covers_every_window_at_expected_density(spark):
    words_df = make_df(
        spark, "words array<string>", [(generate_text(3, 5000).split(),)]
    )
    ((positions,),) = collect_sorted_tuples(
        words_df.select(decontamination.winnow(col("words"), 5, 6))
    )
    assert (
        max(
            after - before
            for before, after in zip([-1, *positions], [*positions, 4996])
        )
        <= 6
    )
    assert len(positions) == pytest.approx(2 / 7 * 5000, rel=0.05)


def test_extra_columns_and_empty_tables(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    items = benchmark(spark, [(1, generate_text(906, 60))])
    assert_colliding_columns_preserved(
        decontamination.find_contamination(docs, with_colliding_columns(items))
    )
    clean_df = decontamination.drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    expected = Counter(
        row for row in EDGE_CASE_ROWS if row[1] != generate_text(906, 60)
    )
    assert Counter(collect_sorted_tuples(clean_df, "doc_id", "text")) == expected
    assert decontamination.drop_contaminated(docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert decontamination.find_contamination(documents(spark, []), items).isEmpty()

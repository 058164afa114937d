"""Test quality counts against a Python reference, and rules on synthetic low-quality text."""

from collections import Counter

import pytest

from loadline.llm import quality, queries
from loadline.llm.quality import Threshold
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import physical_plan, records, collect_sorted_tuples


def reference_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(symbol in "#*$%&|<>" for symbol in text or ""),
        "n_stop_words": sum(word.lower() in quality.STOP_WORDS for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_short_lines": sum(len(split_words(line)) <= 3 for line in lines),
        "n_repeat_words": len(
            {
                pos + i
                for pos, gram in enumerate(trigrams)
                if trigram_counts[gram] > 1
                for i in range(3)
            }
        ),
    }


def test_counts_match_python_reference(spark):
    texts = [
        "a b c a b c",
        "a b c A b c",
        "x y\n \n \nx y\nx y\r\n#<|>",
        "a a a a",
        "a b",
    ]
    texts += [generate_text(seed, 200, vocabulary=4) for seed in range(10)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, LONG_ROW]
    actual = records(quality.assess_quality(documents(spark, rows)))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        expected = reference_counts(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_each_low_quality_case_fails_only_its_own_rule(spark):
    clean_text = generate_text(1, 120)
    lines = clean_text.split("\n")
    cases = {
        "": clean_text,
        "words": generate_text(2, 49),
        "mean_word_length": clean_text.replace(" w", " " + "w" * 12),
        "symbols_per_word": clean_text.replace(" w", " #w"),
        "capital_share": clean_text.upper(),
        "stop_word_share": clean_text.replace(" ", " x"),
        "repeated_word_share": clean_text.replace("\n", " ") * 2,
        "duplicate_line_share": "\nx\ny\n".join([*lines, lines[0]]),
        "short_line_share": "\n".join(
            map(" ".join, zip(*[iter(clean_text.split())] * 3))
        ),
        "bullet_line_share": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}... " for line in lines),
    }
    result_df = quality.assess_quality(
        documents(spark, list(enumerate(cases.values())))
    )
    assert [
        ",".join(row[1]) for row in collect_sorted_tuples(result_df, "doc_id", "failed")
    ] == list(cases)


def test_thresholds_are_inclusive_and_reject_unknown_metrics(spark):
    docs = documents(spark, [(n, "x " * n) for n in range(5)])
    assert collect_sorted_tuples(
        quality.filter_by_quality(docs, [Threshold("words", 1, 3)]), "doc_id"
    ) == [
        (1,),
        (2,),
        (3,),
    ]
    assert quality.filter_by_quality(docs, [], stop_words=()).count() == 5
    with pytest.raises(ValueError, match="No measure"):
        Threshold("beauty", least=1)


def test_extra_columns_and_empty_tables(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    assert_colliding_columns_preserved(quality.assess_quality(docs), "kept")
    assert_colliding_columns_preserved(filtered_df := quality.filter_by_quality(docs))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (906,),
        (906,),
        (906,),
    ]
    assert quality.assess_quality(documents(spark, [])).isEmpty()


def test_filter_tokenizes_once_without_shuffle_or_python_udf(spark, sample_dir):
    docs = queries.read_table(spark, str(sample_dir), "documents")
    plan = physical_plan(quality.filter_by_quality(docs))
    assert (
        plan.count("sort_array")
        == physical_plan(quality.assess_quality(docs)).count("sort_array")
        == 3
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_quality_rules_agree_with_sample_labels(spark, larger_dir):
    labels = queries.read_table(spark, str(larger_dir), "labels")
    labeled_df = queries.quality_rules(spark, str(larger_dir)).join(labels, "doc_id")
    assert labeled_df.filter("base_failed and kept").isEmpty()
    confusion_matrix = Counter(
        collect_sorted_tuples(labeled_df.filter("n_words >= 50"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]

"""Tests for base quality counts against a Python reference, and for per-group adaptive thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from subtally.llm import queries
from subtally.llm.quality import (
    SKETCH_RELATIVE_ACCURACY,
    COUNT_COLUMNS,
    compute_adaptive_thresholds,
    evaluate_quality,
    compute_quality_signals,
    sketch_signals,
)
from tests.llm.corpus import (
    sort_by_id,
    doc,
    create_documents_df,
    generate_text,
    run_sql,
)
from tests.support import collect_dicts, values


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = text.split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    nonblank_lines = [line for line in lines if re.search(r"[^ \t-\r]", line)]
    num_duplicate_lines = sum(
        line in nonblank_lines[:index] for index, line in enumerate(nonblank_lines)
    )
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_base_counts_match_reference(spark):
    texts = [
        None,
        "",
        " \n \n ",
        "a\na\na \n\n\na\r",
        "🦜é x <#> $1\x0b&",
        "a a a a",
        "a b c a b c",
    ]
    texts += [
        generate_text(49, 0),
        generate_text(50, 0),
        generate_text(200, 1, vocabulary=7),
        generate_text(100_000, 2),
    ]
    texts += [
        f"{generate_text(25, 3)} {generate_text(num_unique, 4)} {generate_text(25, 3)}"
        for num_unique in (49, 50)
    ]
    rows = [*map(doc, range(99), texts), doc(None, "x", None, None), doc(3, texts[3])]

    result = values(
        evaluate_quality(create_documents_df(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )

    expected = [
        (row["doc_id"], *compute_expected_counts(row["text"] or "")) for row in rows
    ]
    assert result == sort_by_id((*row, not row[-1]) for row in expected)


def generate_random_text(word_length, seed):
    rng = random.Random(seed)
    lengths = [word_length + rng.randrange(-1, 2) for _ in range(60)]
    return " ".join("".join(rng.choices("abcdefghij", k=length)) for length in lengths)


@pytest.mark.usefixtures("small_keys_are_hot", "nothing_is_broadcast")
def test_thresholds_adapt_to_each_group_and_small_groups_are_pooled(spark):
    groups = [("fi", "web", 12, 200), ("fi", None, 4, 50), ("en", "web", 4, 900)]
    rows = [
        doc(None, generate_random_text(word_length, seed), lang, source)
        for lang, source, word_length, count in groups
        for seed in range(count)
    ]
    cases = {
        1: ("fi", "web", 12, []),
        2: ("en", "web", 12, ["word_length"]),
        3: ("fi", None, 12, ["word_length"]),
        4: ("fi", "small", 12, []),
        5: ("fi", "small", 4, ["word_length"]),
        6: ("xx", "small", 12, ["word_length"]),
    }
    rows += [
        doc(n, generate_random_text(word_length, -n), *group)
        for n, (*group, word_length, _) in cases.items()
    ]
    rows += [
        doc(7, generate_random_text(4, 7).upper()),
        doc(8, generate_random_text(4, 8) + " &"),
    ]

    result = values(
        evaluate_quality(create_documents_df(spark, rows)),
        "doc_id",
        "kept",
        "failed_signals",
    )

    assert all(kept for doc_id, kept, _ in result if doc_id is None)
    expected = [
        (doc_id, not failed_signals, failed_signals)
        for doc_id, (*_, failed_signals) in cases.items()
    ]
    assert result[-8:] == [*expected, (7, False, ["capital_share"]), (8, True, [])]


def test_merged_sketches_approximate_global_quartiles(spark, sample_dir):
    signals_df = compute_quality_signals(
        queries.read_table(spark, sample_dir, "documents")
    )
    partial_sketches = [
        sketch_signals(signals_df.where(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    ]
    thresholds_df = compute_adaptive_thresholds(
        partial_sketches[0].union(partial_sketches[1])
    )
    (actual,) = values(
        thresholds_df.where("pool.level = 0 and signal = 'word_length'"), "q1", "q3"
    )

    lengths = values(signals_df.where("not base_failed"), "word_length")
    expected = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert actual == pytest.approx(expected, rel=SKETCH_RELATIVE_ACCURACY)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_rejects_low_quality_and_retains_clean_documents(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, sample_dir))
    }
    labels = run_sql(sample_dir, "FROM labels")
    labelled_results = [
        (row["quality"], results_by_id[row["doc_id"]]) for row in labels
    ]
    clean_kept_flags = [
        row["kept"]
        for is_clean, row in labelled_results
        if is_clean and not row["base_failed"]
    ]
    assert np.mean(clean_kept_flags) >= 0.98
    assert (
        np.mean([row["kept"] for is_clean, row in labelled_results if not is_clean])
        <= 0.2
    )

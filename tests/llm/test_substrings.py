"""Tests for substring deduplication against a brute-force sliding-window baseline."""

import math
import random
import re

import pytest

from subtally.llm import queries, substrings
from subtally.llm.substrings import extend_hits, remove_repeated_passages
from tests.llm.corpus import (
    sort_by_id,
    doc,
    create_documents_df,
    generate_text,
    run_sql,
    words,
)
from tests.support import assert_same_rows, collect_dicts, values

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [
        (row["doc_id"], re.findall(r"[^ \t-\r]+", row["text"] or "")) for row in rows
    ]

    def enumerate_ngrams(tokens):
        return enumerate(zip(*(tokens[offset:] for offset in range(window))))

    first_doc_by_ngram, result = {}, []
    for doc_id, tokens in sorted(
        tokenized_docs, key=lambda pair: math.inf if pair[0] is None else pair[0]
    ):
        removed_positions = set()
        for start, ngram in enumerate_ngrams(tokens):
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id:
                removed_positions.update(range(start, start + window))
        kept_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        result.append(
            (doc_id, len(tokens), len(removed_positions), " ".join(kept_tokens))
        )
    return sort_by_id(result)


def generate_edge_case_corpus(window):
    """Generate documents sharing substrings of lengths near the window size, at every offset."""
    rng = random.Random(window)
    passages = [words(3 * window, seed) for seed in range(3)]

    def sample_fragment():
        start = rng.randrange(window)
        length = window + rng.choice([-1, 0, 1, window])
        prefix = words(rng.randrange(window), rng.random())
        return prefix + rng.choice(passages)[start:][:length]

    texts = [" ".join(sample_fragment() + sample_fragment()) for _ in range(60)]
    for offset in range(window):
        for length in (window - 1, window):
            shared = generate_text(length, f"{offset} {length}")
            texts += [
                f"{generate_text(offset, rng.random())} {shared} end{offset}",
                shared,
            ]
    texts += [generate_text(150, seed, vocabulary=2) for seed in range(8)]
    texts += [
        generate_text(30_000, 7),
        generate_text(30_000, 7).replace(" ", "\n\t"),
        f"{generate_text(window, 8)} " * 3,
    ]
    texts += ["la " * 400, "la " * window, "LA " * window, None, "", " "] + [
        generate_text(70, 9)
    ] * 25
    rows = [*map(doc, rng.sample(range(-(2**61), 2**61), len(texts)), texts)]
    duplicate_id_rows = [
        doc(5, generate_text(80, 10)),
        doc(5, generate_text(90, 10)),
        *[doc(6, generate_text(99, 10))] * 20,
    ]
    return [
        *rows,
        *duplicate_id_rows,
        doc(None, texts[0]),
        doc(None, generate_text(60, 11)),
        doc(None, generate_text(61, 11)),
    ]


def test_substring_dedup_matches_brute_force(spark):
    rows = generate_edge_case_corpus(50)
    result_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert values(result_df, *RESULT_COLUMNS) == brute_force_substring_dedup(rows, 50)


@pytest.mark.parametrize("window", [7, 50])
def test_substring_dedup_matches_brute_force_across_many_chunks(
    spark, monkeypatch, small_keys_are_hot, window
):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_CHUNK", 1)
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", 40_000)
    rows = generate_edge_case_corpus(window)
    result_df = remove_repeated_passages(create_documents_df(spark, rows), window)
    assert values(result_df, *RESULT_COLUMNS) == brute_force_substring_dedup(
        rows, window
    )


def test_extend_hits_stops_at_first_mismatch():
    spans = extend_hits(b"x a b c d y f g".split(), 1, [2, 3, 6], b"a b c d e f g h")
    assert spans.T.tolist() == [[1, 5], [6, 8]]


def test_spans_are_maximal_repeats(spark):
    rows = [doc(1, "a b c d e f g h"), doc(2, "x b c d e y z f g h")]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), 3)
    spans = dict(result_df.select("doc_id", "spans").collect())
    assert spans == {1: [], 2: [(1, 5), (7, 10)]}


def test_empty_input_returns_no_rows(spark):
    assert values(remove_repeated_passages(create_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.get_duckdb_sql("without_repeated_passages"))
    assert_same_rows(
        collect_dicts(queries.without_repeated_passages(spark, sample_dir)), expected
    )
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)

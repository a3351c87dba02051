"""Tests for line deduplication against an all-pairs edit distance reference."""

import random
from functools import cache

import pytest

import corpus_pipeline
from subtally.llm.lines import remove_repeated_lines
from tests.llm.corpus import sort_by_id, doc, create_documents_df, generate_text
from tests.support import values


@cache
def distance(one, other):
    row = range(len(other) + 1)
    for i, left in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(other):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_chars):
    def is_near_duplicate(one, other):
        comparable = (
            min(len(one), len(other)) >= min_chars
            and abs(len(one) - len(other)) <= max_edits
        )
        return one == other or (comparable and distance(one, other) <= max_edits)

    seen, result = set(), []
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        retained_lines, removed_indices = [], []
        for index, raw_line in enumerate(row["text"].split("\n")):
            line = raw_line.strip()
            if line and any(is_near_duplicate(line, seen_line) for seen_line in seen):
                removed_indices.append(index)
            else:
                retained_lines.append(raw_line)
            seen |= {line} - {""}
        result.append((row["doc_id"], "\n".join(retained_lines), removed_indices))
    return result


def generate_mutated_corpus():
    rng, alphabet = random.Random(3), "abé語"
    base_lines = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 18))) for _ in range(60)
    ]

    def generate_line():
        text = rng.choice(base_lines)
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *alphabet])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        return rng.choice(["", "", " "]) + text + rng.choice(["", "", "\r"])

    return [
        doc(n, "\n".join(generate_line() for _ in range(8)))
        for n in rng.sample(range(99), 50)
    ]


@pytest.mark.parametrize(("edits", "min_chars"), [(0, 10), (1, 1), (2, 5)])
def test_line_dedup_matches_brute_force(spark, edits, min_chars):
    rows = generate_mutated_corpus()
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows), edits, min_chars
    )
    assert values(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force_line_dedup(rows, edits, min_chars)


def test_handles_edge_cases_and_hot_keys(
    spark, small_keys_are_hot, nothing_is_broadcast
):
    long_line = generate_text(60_000, 1)
    footer = "all rights reserved"
    visitor_rows = [
        (100 + n, f"you are visitor {chr(0x4E00 + n)}\n{footer}") for n in range(60)
    ]
    cases = [
        (1, f"{long_line}\n\n\n{footer}", f"{long_line}\n\n\n{footer}"),
        (2, f"{long_line[:-9]}!{long_line[-9:]}\nyes", "yes"),
        (3, "yet\nyes\nyet", "yet"),
        (3, "yet\nyes\nyet", "yet"),
        (4, None, None),
        (5, "", ""),
        (
            6,
            "=" * 10**6 + "\n" + "=" * (10**6 + 1) + "\n-" + "=" * 999_999,
            "=" * 10**6,
        ),
        (None, f"{footer}.\nwithout an id", "without an id"),
        (*visitor_rows[0], "you are visitor 一"),
        *[(*row, "") for row in visitor_rows[1:]],
    ]
    docs_df = create_documents_df(
        spark, [doc(doc_id, text) for doc_id, text, _ in cases]
    )
    result_df = remove_repeated_lines(docs_df)

    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    expected = sort_by_id(
        (doc_id, expected_text, "extra") for doc_id, _, expected_text in cases
    )
    assert values(result_df, "doc_id", "text", "row") == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()


def test_stage_removes_lines_within_one_word_edit_of_earlier_line(spark):
    rng = random.Random(5)
    vocabulary = ["river", "stone", "été", "語言", "a"]
    base_lines = [rng.choices(vocabulary, k=rng.randrange(3, 12)) for _ in range(25)]

    def generate_line():
        words = list(rng.choice(base_lines))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            inserted = rng.choices(vocabulary, k=rng.randrange(2))
            words[position : position + rng.randrange(2)] = inserted
        return rng.choice([" ", " ", "  "]).join(words)

    def is_near_duplicate(one, other, min_length):
        lengths = len(one), len(other)
        comparable = min(lengths) >= min_length and max(lengths) - min(lengths) <= 1
        return comparable and distance(one, other) <= 1

    def find_duplicates(tokenize, min_length):
        tokenized = [tuple(tokenize(line)) for line in lines]
        return {
            n
            for n in range(200)
            if any(
                is_near_duplicate(tokenized[n], prev, min_length)
                for prev in tokenized[:n]
            )
        }

    lines = [generate_line() for _ in range(200)]
    char_duplicates = find_duplicates(list, 10)
    word_duplicates = find_duplicates(str.split, 5)
    docs_df = create_documents_df(spark, [doc(n, text) for n, text in enumerate(lines)])
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.deduplicate_lines(spark, docs_df, "").collect()
    }

    assert word_duplicates - char_duplicates
    assert (
        retained_ids == set(map(lines.index, lines)) - char_duplicates - word_duplicates
    )

"""Tests for HyperMinHash sketches, and for near-duplicate clustering against an all-pairs reference."""

import random
import re
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from subtally.llm import components, hyperminhash, queries, spanning
from subtally.llm.hashing import hash_windows, hash_words, mix64
from subtally.llm.near_duplicates import (
    _ShingleMatcher,
    _sketch_document,
    find_near_duplicates,
)
from tests.llm.corpus import (
    sort_by_id,
    doc,
    create_documents_df,
    generate_text,
    run_sql,
    label_connected_components,
    words,
)
from tests.support import assert_same_rows, collect_dicts, values

DENSIFICATION_ORDER = hyperminhash.build_densification_order()


def registers(numbers):
    hashes = np.sort(mix64(np.asarray(numbers, np.uint64)))
    return hyperminhash.deserialize_sketches(
        [hyperminhash.build_sketch(hashes, DENSIFICATION_ORDER)]
    )


def test_register_stores_leading_zero_count_and_next_ten_bits():
    min_hash = int("00000111" + "0001" + "1011001110".ljust(52, "1"), 2)
    sketch = hyperminhash.build_sketch(
        np.array([min_hash, 2**59 - 1], np.uint64), DENSIFICATION_ORDER
    )
    (register_values,) = hyperminhash.deserialize_sketches([sketch])
    assert divmod(register_values[7], 1024) == (3, 0b1011001110)
    assert np.count_nonzero(register_values < hyperminhash.DENSIFIED_FLAG) == 1


def test_expected_collisions_match_observed_mean():
    sketches = np.vstack(
        [registers(range(n * 3_000, (n + 1) * 3_000)) for n in range(300)]
    )
    collision_counts = [
        (sketches[n] == sketches[n + 1 :]).sum(axis=1) for n in range(len(sketches) - 1)
    ]
    (expected,) = hyperminhash.expected_collisions(3_000, np.array([3_000]))
    assert np.concatenate(collision_counts).mean() == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize("union", [5, 50, 500, 20_000])
def test_jaccard_estimate_at_threshold_is_accurate_with_no_false_negatives(union):
    estimates, intersection = [], union * 4 // 5
    for start in range(0, 200 * union, union):
        pair = registers(range(start, start + union))[0], union
        pair += registers(range(start, start + intersection)), np.array([intersection])
        assert hyperminhash.may_reach_threshold(0.8, *pair).all()
        estimates.append(hyperminhash.estimate_jaccard(*pair)[0])
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


@pytest.mark.parametrize("width", [1, 2, 4, 5, 25])
def test_window_hashes_match_iff_words_match(width):
    tokens = [word.encode() for word in words(3_000, width, vocabulary=2)]
    windows = [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]
    hashes = hash_windows(hash_words(tokens), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def apply_random_edits(tokens, num_edits, seed):
    rng, tokens = random.Random(seed), list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"x{seed}"
    return tokens


def test_comparison_count_is_linear_for_large_cluster():
    original, comparisons = words(300, 0), []

    class CountingMatcher(_ShingleMatcher):
        def linked(self, member, other):
            comparisons.append(other)
            return super().linked(member, other)

    def build_member(node):
        text = " ".join(apply_random_edits(original, 1, node)).encode()
        *_, n_shingles, _, sketch = _sketch_document(
            4, DENSIFICATION_ORDER, node, node, text
        )
        return (
            0,
            0,
            1,
            False,
            node,
            0,
            {"n_shingles": n_shingles, "sketch": sketch, "text": text},
        )

    edges = list(
        spanning._cluster_block(
            partial(CountingMatcher, 80, 4), [*map(build_member, range(200))]
        )
    )
    assert len(edges) == len(comparisons) == 199


def generate_edge_case_corpus():
    chain = [words(150, 1)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 3, step))
    borderline = [
        apply_random_edits(words(120, 2), 1 + seed % 4, seed) for seed in range(40)
    ]
    long_doc = words(60_000, 3)
    texts = [
        " ".join(tokens)
        for tokens in (
            *chain,
            *borderline,
            long_doc,
            apply_random_edits(long_doc, 200, 0),
        )
    ]
    texts += [generate_text(60, 4)] * 30 + [
        generate_text(40, seed) for seed in range(10, 20)
    ]
    texts += [
        "a b c d e f g",
        "A b\tc\x0bd e\r\nf g h",
        "a b c d e f",
        "a b c d e f g h i j",
    ]
    texts += [None, None, "", " \n", "one two", "ONE  two", "Ä b", "ä b", "x y", "x y"]
    ids = random.Random(0).sample(range(-50, 500), len(texts))
    rows = [*map(doc, ids, texts)]
    return [
        *rows,
        rows[0],
        rows[20],
        doc(None, texts[0]),
        doc(None, None),
        doc(ids[3], "one two"),
    ]


def brute_force_clusters(rows, width):
    def extract_shingles(text):
        tokens = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
        return {tuple(tokens[start : start + width]) for start in starts}

    shingle_sets = [(row["doc_id"], extract_shingles(row["text"])) for row in rows]
    candidates = [
        (node, shingles)
        for node, shingles in shingle_sets
        if node is not None and shingles
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(candidates, 2)
        if 100 * (overlap := len(left & right))
        >= 80 * (len(left) + len(right) - overlap)
    ]
    labels = label_connected_components([node for node, _ in shingle_sets], edges)
    return sort_by_id(
        (node, len(shingles), labels[node], node == labels[node])
        for node, shingles in shingle_sets
    )


def test_clusters_match_brute_force(spark):
    rows = generate_edge_case_corpus()
    assert values(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == brute_force_clusters(rows, 5)


@pytest.mark.usefixtures("small_keys_are_hot", "nothing_is_broadcast")
def test_clusters_match_brute_force_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(spanning, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 30)
    rows = generate_edge_case_corpus()
    assert values(
        find_near_duplicates(create_documents_df(spark, rows), 4)
    ) == brute_force_clusters(rows, 4)


def test_empty_input_returns_no_rows(spark):
    assert values(find_near_duplicates(create_documents_df(spark, []))) == []


def test_query_matches_duckdb(spark, sample_dir):
    expected = run_sql(sample_dir, queries.get_duckdb_sql("near_duplicate_documents"))
    assert_same_rows(
        collect_dicts(queries.near_duplicate_documents(spark, sample_dir)), expected
    )
    assert not all(row["kept"] for row in expected)

"""Tests for Viterbi segmentation against exhaustive search, and for lossless round trips."""

import os
import random
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from subtally.llm import queries
from subtally.llm.pieces import (
    DEFAULT_MODEL,
    Encoder,
    Vocabulary,
    build_automaton,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
    build_word_pattern,
)
from subtally.schemas import LONG, Table
from tests.llm.corpus import doc, create_documents_df, generate_text, run_sql
from tests.support import create_df, collect_dicts, values


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    )


def best_score(pieces, text):
    @cache
    def score_suffix(start):
        piece_ends = [
            end for end in range(start + 1, len(text) + 1) if text[start:end] in pieces
        ]
        return max(
            (pieces[text[start:end]][1] + score_suffix(end) for end in piece_ends),
            default=0,
        )

    return score_suffix(0)


def assert_optimal_encoding(vocabulary, texts):
    encoder = Encoder(vocabulary, build_automaton(vocabulary.pieces))
    scores = dict(vocabulary.pieces.values())
    for text in texts:
        ids, prefixed_text = encoder.encode(text.encode()), vocabulary.prefix + text
        assert (
            b"".join(vocabulary.surfaces[piece_id] for piece_id in ids).decode()
            == prefixed_text
        )
        expected_score = best_score(vocabulary.pieces, prefixed_text)
        assert sum(scores[piece_id] for piece_id in ids) == pytest.approx(
            expected_score, rel=1e-12
        )


@pytest.mark.parametrize("seed", range(10))
def test_encoding_is_optimal_with_overlapping_pieces(seed):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(rng.choices("ab ", k=rng.randrange(2, 6))) for _ in range(40)
    ]
    piece_texts = sorted({*"ab ", *multichar_pieces})
    pieces = {
        text: (piece_id, -rng.uniform(1, 9))
        for piece_id, text in enumerate(piece_texts)
    }
    synthetic_vocabulary = Vocabulary(
        pieces, [text.encode() for text in piece_texts], [], 0, ""
    )
    assert_optimal_encoding(
        synthetic_vocabulary, ["".join(rng.choices("ab ", k=40)) for _ in range(20)]
    )


def test_encoding_is_optimal_with_real_vocabulary():
    vocabulary = load_vocabulary(fewest_pieces=True)
    assert_optimal_encoding(
        vocabulary,
        ["Unbelievably   internationalised ", " Größenordnung, привет 2024!"],
    )


def apply_bpe_merges(priorities, text):
    tokens = list(text)
    while candidates := [
        n for n in range(len(tokens) - 1) if tokens[n] + tokens[n + 1] in priorities
    ]:
        position = max(candidates, key=lambda n: priorities[tokens[n] + tokens[n + 1]])
        tokens[position : position + 2] = [tokens[position] + tokens[position + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_greedy_bpe_with_ties_and_unreachable_pieces(seed):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(rng.choices("ab ", k=rng.randrange(2, 6))) for _ in range(60)
    ]
    piece_texts = sorted({*"ab ", *multichar_pieces})
    priorities = {text: -float(rng.randrange(8)) for text in piece_texts}
    pieces = {text: (piece_id, -1.0) for piece_id, text in enumerate(piece_texts)}
    encoder = Encoder(
        Vocabulary(pieces, [], [], 0, "", priorities), build_automaton(pieces)
    )
    for text in ["".join(rng.choices("ab ", k=40)) for _ in range(50)]:
        actual = [piece_texts[piece_id] for piece_id in encoder.encode(text.encode())]
        assert actual == apply_bpe_merges(priorities, text)


def test_ids_match_sentencepiece_for_random_pieces_and_repeated_characters(
    vocabulary, model
):
    rng = random.Random(0)
    encoder = Encoder(vocabulary, build_automaton(vocabulary.pieces))
    runs = [character * count for character in " =-.a\n\t0🦜" for count in range(1, 70)]
    fragments = [*vocabulary.pieces, *runs * 10]
    texts = [*runs, *("".join(rng.choices(fragments, k=12)) for _ in range(3_000))]
    assert [encoder.encode(text.encode()).tolist() for text in texts] == model.encode(
        texts
    )


def test_word_pattern_never_splits_inside_a_piece():
    pieces = ["aa", " ab", "b]", "]c", "..", "  "]
    assert build_word_pattern(pieces).findall("ab]c..  a\nb ") == [
        "ab]c",
        "..",
        "  a",
        "\n",
        "b",
        " ",
    ]
    assert build_word_pattern([*pieces, "a b"]).findall("a b.\nc") == ["a b.\nc"]


def test_cache_eviction_does_not_change_ids(vocabulary, model, monkeypatch):
    monkeypatch.setattr("subtally.llm.pieces.REMEMBERED_WORDS", 3)
    monkeypatch.setattr("subtally.llm.pieces.REMEMBERED_PAIRS", 5)
    encoder = Encoder(vocabulary, build_automaton(vocabulary.pieces))
    text = "Unbelievably internationalised, über alle Maßen. " * 3
    assert (
        encoder.encode(text.encode()).tolist() == model.encode(text)
        and len(encoder) <= 3
    )


def test_round_trip_preserves_edge_case_texts(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a▁b",
        "<s></s><0x41>",
        "🦜\x00\n\tﬁ",
        "x" * 50_000,
    ]
    rows = [
        *map(doc, range(9), [*texts, generate_text(100_000, 0)]),
        *[doc(None, "twice")] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    encoded_df = encode_pieces(docs_df, vocabulary)

    assert values(decode_pieces(encoded_df, vocabulary)) == values(
        docs_df, "doc_id", "text"
    )
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(encoded_df)}
    assert all(
        row["round_trip"] and min(row["ids"] or [3]) > 2 for row in rows_by_id.values()
    )
    assert (rows_by_id[0]["ids"], rows_by_id[0]["n_tokens"], rows_by_id[1]["ids"]) == (
        None,
        0,
        [],
    )
    assert encode_pieces(create_documents_df(spark, []), vocabulary).isEmpty()


def test_decode_tolerates_invalid_ids(spark, vocabulary):
    word_id = vocabulary.pieces[" word"][0]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    rows = [{"doc_id": 1, "ids": [1, word_id, None, 10**12, lead_byte_id, 2]}]
    encoded_df = create_df(
        spark, Table.of("encoded", doc_id=LONG, ids=ArrayType(LONG)), rows
    )
    assert values(decode_pieces(encoded_df, vocabulary)) == [(1, "word ⁇  ⁇ �")]


def test_query_matches_sentencepiece_encode_and_decode(spark, sample_dir, model):
    texts = [
        row["text"] for row in run_sql(sample_dir, "FROM documents ORDER BY doc_id")
    ]
    encoded_df = queries.encoded_documents(spark, sample_dir)
    id_lists = [ids for _, ids in values(encoded_df, "doc_id", "ids")]
    assert [model.decode(ids) for ids in id_lists] == texts
    assert id_lists == model.encode(texts)

"""Tests for text normalization, term matching and lexicon training. The insults are synthetic."""

import math
import zlib

import pytest
from pyspark.sql.functions import col

from subtally.llm import queries
from subtally.llm.folding import normalize_words
from subtally.llm.lexicon_training import is_held_out, learn_lexicon
from subtally.llm.toxicity import Lexicon, TermCounter, drop_toxic, score_toxicity
from tests.llm.corpus import LABELS, doc, create_documents_df, generate_text, run_sql
from tests.support import create_df, collect_dicts, values

LEXICON = Lexicon(
    {"idiot": 2.0, "trash": 1.0, "loser*": 1.0, "shut up": 0.5}, bias=-3.0
)


@pytest.mark.parametrize(
    ("plain", "disguises"),
    [
        (
            "idiot",
            [
                "IDIOT!!!",
                "1d10t",
                "іdіоt",
                "ＩＤＩＯＴ",
                "ídíöt",
                "id​iot",
                "id!ot",
                "𝐢𝐝𝐢𝐨𝐭",
            ],
        ),
        (
            "stupid",
            ["$tupid", "5tup1d", "stupid$$$", "$$$stupid", "**stupid**", "ѕтuрid"],
        ),
        ("loser", ["1oser", "L0S3R", "|oser"]),
        ("trash", ["tr@sh", "7r45h"]),
    ],
)
def test_obfuscated_variants_normalize_to_same_word(plain, disguises):
    assert [normalize_words(text) for text in disguises] == [
        normalize_words(plain)
    ] * len(disguises)


def test_normalization_preserves_numbers():
    assert normalize_words("455 for $5, | 2024!") == ["455", "for", "5", "2024"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("idiot idiot, idiotic", {"idiot": 2}),
        ("losers come closer", {"loser*": 1}),
        ("Shut...\nup", {"shut up": 1}),
        ("an idiot-proof trash can", {}),
        ("trash trash can trash", {"trash": 2}),
        ("trash cannon", {"trash": 1}),
    ],
)
def test_terms_match_whole_words_outside_exceptions(text, expected):
    assert (
        TermCounter(LEXICON.weights, LEXICON.exceptions).count(normalize_words(text))
        == expected
    )


def test_scores_are_length_normalized_and_handle_edge_cases(spark):
    texts = {
        1: "you 1d10t",
        2: f"{generate_text(100_000, 0)} idiot",
        3: "",
        4: None,
        None: "trash can",
    }
    docs_df = create_documents_df(
        spark, [doc(*pair) for pair in texts.items()] + [doc(3, "")]
    )

    def expected_score(weight, length):
        return pytest.approx(1 / (1 + math.exp(3 - 100 * weight / (length + 10))))

    no_match_result = (expected_score(0, 0), 0, [])
    assert values(score_toxicity(docs_df, LEXICON)) == [
        (None, *no_match_result),
        (1, expected_score(2, 2), 1, ["idiot"]),
        (2, expected_score(2, 100_001), 0, ["idiot"]),
        *[(doc_id, *no_match_result) for doc_id in (3, 3, 4)],
    ]
    non_toxic_df = drop_toxic(docs_df, LEXICON)
    assert non_toxic_df.columns == docs_df.columns
    assert values(non_toxic_df, "doc_id") == [(None,), (2,), (3,), (3,), (4,)]
    assert values(score_toxicity(create_documents_df(spark, []), LEXICON)) == []


def test_learned_stem_matches_unseen_variants_but_not_similar_words(spark):
    toxic_rows = [
        doc(n, f"{generate_text(80, n)} grumb{'aeiou'[n % 5]}x grumb{'bcd'[n % 3]}")
        for n in range(20)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *toxic_rows,
            *[doc(n, generate_text(80, n)) for n in range(20, 99)],
            doc(99, None),
        ],
    )
    labels = [{"doc_id": n, "toxic": int(n < 20)} for n in range(102)]
    labels += [{"doc_id": None, "toxic": 1}, {"doc_id": 50, "toxic": None}, labels[0]]

    lexicon = learn_lexicon(
        docs_df, create_df(spark, LABELS, labels), rows_per_label=60
    )

    unseen_rows = [
        doc(1, f"{generate_text(80, 200)} grumbzzz GRUMBY"),
        doc(2, "a gruff and grumpy grunt"),
    ]
    predicted = values(
        score_toxicity(create_documents_df(spark, unseen_rows), lexicon),
        "doc_id",
        "predicted",
    )
    assert predicted == [(1, 1), (2, 0)]


def test_single_class_training_data_yields_empty_lexicon(spark):
    docs_df = create_documents_df(spark, [doc(1, "some text")])
    lexicon = learn_lexicon(
        docs_df, create_df(spark, LABELS, [{"doc_id": 1, "toxic": 1}])
    )
    assert not lexicon.weights and drop_toxic(docs_df, lexicon).count() == 1


def test_held_out_precision_and_recall_meet_threshold(spark, sample_dir):
    assert (
        queries.read_training_labels(spark, sample_dir).where(is_held_out()).isEmpty()
    )
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).where(col("score").between(0, 1))
    scores = {row["doc_id"]: row for row in collect_dicts(scores)}
    assert len(scores) == queries.read_table(spark, data_dir, "documents").count()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )

    labeled_scores = [
        (row["toxic"], scores[row["doc_id"]])
        for row in run_sql(data_dir, "FROM labels")
    ]
    outcomes = [
        (label, row["predicted"]) for label, row in labeled_scores if row["held_out"]
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9

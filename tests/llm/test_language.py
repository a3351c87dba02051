"""Tests for multi-signal page language identification. The pages and hosts are synthetic."""

import pytest
from pyspark.sql.functions import lit

from subtally.llm import queries
from subtally.llm.language import identify_languages, parse_html, train_text_model
from subtally.schemas import LONG, STRING, Table
from tests.llm.corpus import doc, create_documents_df, with_conflicting_columns
from tests.support import create_df, collect_dicts, values

PAGES = Table.of("pages", page_id=LONG, url=STRING, html=STRING)
ENGLISH = "the weather was fine and they walked through the town with their friends "
GERMAN = "das wetter war schön und sie gingen mit ihren freunden durch die stadt "


@pytest.fixture(scope="module")
def model(spark):
    rows = [doc(1, ENGLISH, "en-GB"), doc(2, GERMAN, "DE")]
    rows += [doc(3, GERMAN, None), doc(4, None, "fr")]
    return train_text_model(create_documents_df(spark, rows))


def predict_page_languages(spark, model, pages):
    rows = [dict(zip(PAGES.columns, page)) for page in pages]
    result = collect_dicts(
        identify_languages(
            with_conflicting_columns(create_df(spark, PAGES, rows)), model
        )
    )
    assert len(result) == len(pages)
    return {row["page_id"]: row for row in result}


@pytest.mark.parametrize(
    ("markup", "words", "declared"),
    [
        (
            "<HTML class=a LANG='de-AT'><p>a&amp;b<script>'</p>x'</script>",
            ["a&b"],
            "de",
        ),
        ('<meta content="fr_FR" property="og:locale">1 < 2', ["1", "<", "2"], "fr"),
        ("<!-- <html lang=es> -->shown<style>left open", ["shown"], None),
    ],
)
def test_parse_html_extracts_visible_text_and_declared_language(
    markup, words, declared
):
    text, lang = parse_html(markup)
    assert (text.split(), lang) == (words, declared)


@pytest.mark.usefixtures("small_keys_are_hot", "nothing_is_broadcast")
def test_each_signal_determines_language_when_others_are_missing(spark, model):
    background_pages = [(None, "http://a.example.com/", ENGLISH)] * 30
    background_pages += [(None, "http://user@News.Beispiel.com:80/x", GERMAN)] * 20
    predictions = predict_page_languages(
        spark,
        model,
        [
            *background_pages,
            (1, "http://news.beispiel.com/", "<p>2024</p>"),
            (2, "http://shop.beispiel.com/", ""),
            (3, "http://unseen.com/", None),
            (4, "http://unseen.de/", None),
            (5, None, "<html lang=de>"),
            (6, "http://news.beispiel.com/", f"<html lang=de>{ENGLISH * 20_000}"),
            (7, None, None),
        ],
    )

    assert model.languages == ["de", "en"]
    assert [
        predictions[page_id]["lang"] for page_id in range(1, 8)
    ] == "de de en de de en und".split()
    assert (
        predictions[1]["confidence"] > predictions[2]["confidence"] > 0.5
        and predictions[7]["confidence"] == 0
    )
    assert (predictions[6]["declared_lang"], predictions[1]["text_lang"]) == (
        "de",
        "und",
    )


def test_overrides_unreliable_declared_language(spark, model):
    background_pages = [(None, None, f"<html lang=en>{GERMAN}")] * 40 + [
        (None, None, ENGLISH)
    ] * 40
    assert (
        predict_page_languages(
            spark, model, [*background_pages, (1, None, "<html lang=en>")]
        )[1]["lang"]
        == "de"
    )


def test_empty_tables(spark, model):
    assert predict_page_languages(spark, model, []) == {}
    untrained_model = train_text_model(create_documents_df(spark, []))
    assert (
        predict_page_languages(spark, untrained_model, [(1, "http://a.de", GERMAN)])[1][
            "lang"
        ]
        == "und"
    )


def test_text_model_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = docs_df.where("doc_id % 3 = 0")
    pages_df = held_out_df.select("doc_id", lit(None), "text").toDF(*PAGES.columns)
    predictions_df = identify_languages(
        pages_df, train_text_model(docs_df.where("doc_id % 3 != 0"))
    )
    expected = set(values(held_out_df, "doc_id", "lang"))
    assert len(
        expected.intersection(values(predictions_df, "page_id", "lang"))
    ) >= 0.95 * len(expected)


def test_learns_rarest_of_many_languages(spark):
    rows = [doc(n, ENGLISH, f"x{n % 200}") for n in range(400)] + [
        doc(400, GERMAN, "de")
    ]
    model = train_text_model(create_documents_df(spark, rows))
    assert len(model.languages) == 201
    assert predict_page_languages(spark, model, [(1, None, GERMAN)])[1]["lang"] == "de"


def test_rejects_model_over_size_limit(spark):
    docs_df = create_documents_df(spark, [doc(1, ENGLISH, "en"), doc(2, GERMAN, "de")])
    with pytest.raises(ValueError, match="2 languages"):
        train_text_model(docs_df, max_model_bytes=128 * 1024)

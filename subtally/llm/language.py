"""Language identification for web pages, combining several signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(suffix | language)
                           * P(language | host)

Only the text model needs labelled data. It produces a soft vote for each page, and the other
factors are estimated from sums of those votes. This discounts unreliable language declarations and
smooths each host's prior towards the domain, suffix and corpus priors. All sums are leave-one-out
to avoid double-counting a page's text. Text dominates on long pages, other signals on short ones.
"""

import html
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from subtally.llm.documents import to_utf8_bytes
from subtally.llm.tasks import map_rows
from subtally.operators.joins import look_up
from subtally.storage.scratch import materialize

UNDETERMINED = "und"
GRAM_BYTES = 3
FEATURE_BITS = 15
FEATURES = 2**FEATURE_BITS

# Every Python worker holds a copy of the text model.
MAX_MODEL_BYTES = 128 * 1024 * 1024

# Weight of the uniform distribution used to smooth each language's trigram distribution.
NOISE = 0.01

# Pseudo-count, in pages, given to the parent level of the hierarchy or to an initial prior.
PRIOR_PAGES = 5.0

# Prior odds that a language declaration or a country suffix indicates the page's language.
DECLARED_ODDS = 20.0
SUFFIX_ODDS = 10.0

# Country-code TLDs with one main language, and common second-level labels such as co in co.uk.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "zh": ("cn", "tw"),
}
SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
DOMAIN_PATTERN = (
    rf"(?:^|\.)([^.]+(?:\.(?:{'|'.join(SECOND_LEVELS)})\.[a-z]{{2}}|\.[^.]+)?)$"
)

# Unclosed comments, scripts and styles match to the end of the page, which keeps the search linear.
HIDDEN_HTML_PATTERN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)"
)
HTML_TAG_PATTERN = re.compile(r"<[a-zA-Z/!?][^<>]*>")
LANG_DECLARATION_PATTERNS = (
    re.compile(r"""(?i)<html\b[^<>]*?[\s:]lang\s*=[\s"']*([a-z]{2,3})(?![a-z])"""),
    re.compile(
        r"(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))"
        r"""[^<>]*?\scontent\s*=[\s"']*([a-z]{2,3})(?![a-z])"""
    ),
)

# Lowercases ASCII letters, replaces other ASCII with spaces and leaves non-ASCII bytes unchanged.
LETTERS_ONLY = bytes(
    c if c > 127 or chr(c).isalpha() else 32 for c in range(256)
).lower()


class TextModel(NamedTuple):
    """Naive Bayes model over hashed byte trigrams, with a row of log-probabilities per feature."""

    languages: list[str]
    log_probabilities: np.ndarray


def _extract_features(text: bytes) -> np.ndarray:
    words = text.translate(LETTERS_ONLY).split()
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (trigrams * np.uint32(2654435761)) >> (32 - FEATURE_BITS)


def _count_features(
    languages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((languages, FEATURES), np.int64)
    for batch in batches:
        for lang_idx, text in zip(*batch.columns):
            np.add.at(
                counts[lang_idx.as_py()],
                _extract_features(text.as_py()).astype(np.intp),
                1,
            )
    lang_idx, feature_idx = np.nonzero(counts)
    yield pa.record_batch(
        {"language": lang_idx, "feature": feature_idx, "n": counts[counts > 0]}
    )


def train_text_model(
    docs: DataFrame, max_model_bytes: int = MAX_MODEL_BYTES
) -> TextModel:
    """Train the text model by counting the trigrams in ``text`` for each ``lang``.

    Labels are reduced to their primary subtag, so ``pt-BR`` becomes ``pt``. Rows without a label or
    letters are ignored. The model takes 128 kB per language regardless of corpus size. Raises
    ``ValueError`` if the total would exceed ``max_model_bytes``.
    """
    primary_subtag = regexp_extract(lower(col("lang").cast("string")), r"[^\s_-]+", 0)
    labelled = docs.select(primary_subtag.alias("lang"), to_utf8_bytes()).where(
        "lang != ''"
    )
    labels = labelled.select("lang").distinct()
    max_languages = max_model_bytes // (4 * FEATURES)
    languages = sorted(row.lang for row in labels.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(
            f"The documents have {labels.count()} languages, but a model of {max_model_bytes} bytes"
            f" holds only {max_languages}; check the lang column or raise max_model_bytes"
        )

    lang_idx_col = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    counts_df = (
        labelled.select(lang_idx_col.alias("language"), "text")
        .mapInArrow(
            partial(_count_features, len(languages)),
            "language long, feature long, n long",
        )
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
    )
    lang_idx, feature_idx, totals = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts = np.zeros((FEATURES, len(languages)))
    counts[feature_idx, lang_idx] = totals
    observed = np.flatnonzero(counts.sum(axis=0))
    probs = (1 - NOISE) * counts[:, observed] / counts[:, observed].sum(
        axis=0
    ) + NOISE / FEATURES
    return TextModel(
        [languages[i] for i in observed], np.log(probs).astype("f4", order="C")
    )


def parse_html(markup: str) -> tuple[str, str | None]:
    """Extract a page's visible text and the primary subtag of its declared language, if any."""
    visible_html = HIDDEN_HTML_PATTERN.sub(" ", markup)
    declared_langs = (
        match[1].lower()
        for pattern in LANG_DECLARATION_PATTERNS
        if (match := pattern.search(visible_html))
    )
    return html.unescape(HTML_TAG_PATTERN.sub(" ", visible_html)), next(
        declared_langs, None
    )


def _score_page(table: np.ndarray, page: int | None, host: str, markup: bytes) -> tuple:
    text, declared_lang = parse_html(markup.decode(errors="replace"))
    features = _extract_features(text.encode())
    # Divide by GRAM_BYTES because overlapping trigrams count each byte three times.
    if len(features) > FEATURES:
        log_likelihood = np.bincount(features, minlength=FEATURES) @ table / GRAM_BYTES
    else:
        log_likelihood = (
            table.take(features, axis=0).sum(axis=0, dtype=float) / GRAM_BYTES
        )
    log_likelihood -= log_likelihood.max()
    vote = np.exp(log_likelihood) / np.exp(log_likelihood).sum() * bool(len(features))
    return page, host, declared_lang, log_likelihood, vote


def _vector_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def _normalize_vector(vector: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        totals = array_repeat(_vector_sum(values), size(values))
        return zip_with(values, totals, lambda x, total: x / total)

    # Bind the vector to a lambda argument so it is evaluated only once.
    return transform(array(vector), divide_by_sum)[0]


def _elementwise_product(*vectors: Column) -> Column:
    return reduce(
        lambda acc, vector: zip_with(acc, vector, lambda a, b: a * b), vectors
    )


def _smooth_votes(votes: Column, prior: Column) -> Column:
    """Normalize the other pages' votes, adding ``PRIOR_PAGES`` pseudo-counts from ``prior``."""
    other_votes = zip_with(
        votes, "vote", lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalize_vector(
        zip_with(other_votes, prior, lambda n, prob: n + PRIOR_PAGES * prob)
    )


def _build_language_odds(
    languages: Sequence[str], expected_lang: Column, odds: float
) -> Column:
    return transform(
        lit(languages), lambda lang: when(lang == expected_lang, odds).otherwise(1.0)
    )


def _with_vote_sums(evidence: DataFrame, num_languages: int) -> DataFrame:
    """Add vote totals for each page's host, domain, suffix and declaration, and for the corpus."""

    def sum_votes(votes_col: str, prefix: str) -> Column:
        return array(*[F.sum(col(votes_col)[i]) for i in range(num_languages)]).alias(
            f"{prefix}_votes"
        )

    level_cols = {
        "domain": regexp_extract("host", DOMAIN_PATTERN, 1),
        "suffix": substring_index("host", ".", -1),
    }
    hosts = (
        evidence.groupBy("host").agg(sum_votes("vote", "host")).withColumns(level_cols)
    )
    hierarchy = hosts = materialize(hosts, "hosts")
    for level in level_cols:
        level_votes = materialize(
            hosts.groupBy(level).agg(sum_votes("host_votes", level)), level
        )
        hierarchy = look_up(hierarchy, level_votes, [level])
    declarations = materialize(
        evidence.groupBy("claim").agg(sum_votes("vote", "claim")), "claims"
    )
    corpus_votes = [
        votes or 0.0
        for votes in declarations.agg(sum_votes("claim_votes", "all")).first()[0]
    ]
    joined = look_up(look_up(evidence, hierarchy, ["host"]), declarations, ["claim"])
    return joined.withColumn("all_votes", lit(corpus_votes))


def _with_posterior(pages: DataFrame, languages: Sequence[str]) -> DataFrame:
    uniform = array_repeat(lit(1 / len(languages)), len(languages))
    pages = pages.withColumn("base", _smooth_votes(col("all_votes"), uniform))

    tld_to_lang = {
        tld: language for language, tlds in COUNTRY_SUFFIXES.items() for tld in tlds
    }
    tld_map = map_from_arrays(lit(list(tld_to_lang)), lit(list(tld_to_lang.values())))
    suffix_odds = _build_language_odds(
        languages, try_element_at(tld_map, col("suffix")), SUFFIX_ODDS
    )
    prior = _normalize_vector(_elementwise_product(col("base"), suffix_odds))
    for level in ("suffix", "domain", "host"):
        prior = _smooth_votes(col(f"{level}_votes"), prior)
    prior = when(col("host") == "", col("base")).otherwise(prior)

    # P(declared | language) is proportional to P(language | declared) / P(language).
    declared_prior = _elementwise_product(
        col("base"), _build_language_odds(languages, col("claim"), DECLARED_ODDS)
    )
    given_declared = _smooth_votes(
        col("claim_votes"), _normalize_vector(declared_prior)
    )
    given_declared = when(col("claim") == "", col("base")).otherwise(given_declared)
    declared_likelihood = zip_with(
        given_declared, "base", lambda prob, base: prob / base
    )

    text_likelihood = transform("likelihood", lambda x: exp(x))
    return pages.withColumn(
        "posterior",
        _normalize_vector(
            _elementwise_product(text_likelihood, declared_likelihood, prior)
        ),
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict the language of each page from its ``url`` and full ``html``.

    Returns ``page_id``, ``host``, ``declared_lang``, ``text_lang`` (text-only prediction), ``lang``
    and its posterior ``confidence``. Ties are broken alphabetically. Null or missing signals are
    ignored; if a page has no signals or the model is empty, ``lang`` is ``und`` with confidence 0.
    Duplicate rows each contribute a vote, and ids are passed through unchanged.
    """
    languages, log_probs = (
        model if model.languages else ([UNDETERMINED], np.zeros((FEATURES, 1)))
    )
    host = coalesce(
        regexp_extract(lower(col("url").cast("string")), HOST_PATTERN, 1), lit("")
    )
    evidence = map_rows(
        pages.select(
            col("page_id").cast("long"), host.alias("host"), to_utf8_bytes("html")
        ),
        partial(_score_page, log_probs),
        "page_id long, host string, declared string, likelihood array<double>, vote array<double>",
    )
    valid_declaration = when(
        col("declared").isin(languages), col("declared")
    ).otherwise("")
    evidence = materialize(evidence.withColumn("claim", valid_declaration), "evidence")
    scored = _with_posterior(_with_vote_sums(evidence, len(languages)), languages)

    def get_top_language(scores_col: str, condition: Column) -> Column:
        argmax = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(condition, element_at(lit(languages), argmax)).otherwise(
            UNDETERMINED
        )

    has_text = array_max("vote") > 0
    can_predict = (has_text | (concat("host", "claim") != "")) & lit(
        bool(model.languages)
    )
    return scored.select(
        "page_id",
        nullif("host", lit("")).alias("host"),
        col("declared").alias("declared_lang"),
        get_top_language("vote", has_text).alias("text_lang"),
        get_top_language("posterior", can_predict).alias("lang"),
        when(can_predict, array_max("posterior")).otherwise(0.0).alias("confidence"),
    )

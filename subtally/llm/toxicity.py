"""Toxicity scoring with a weighted lexicon.

Text is normalized to undo obfuscation, then a single Aho-Corasick pass finds all terms and
exception phrases. Matches inside an exception phrase are ignored. The remaining weights are summed
per hundred words and passed through a logistic function, so one offensive word scores lower in a
long document than in a short message.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from subtally.llm.documents import doc_id, to_utf8_bytes
from subtally.llm.folding import normalize_words
from subtally.llm.tasks import map_rows

# Smoothing term added to the word count, so that a one-word text does not get a rate of 100%.
PADDING_WORDS = 10

# Allowlist of common English phrases in which a potentially offensive word is harmless.
EXCEPTION_PHRASES = (
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "fool proof",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)


@dataclass(frozen=True)
class Lexicon:
    """Terms and their weights, in log-odds per occurrence per hundred words.

    A term is a word or phrase; a trailing ``*`` makes it a prefix match. ``bias`` is the log-odds
    of a text with no matching terms.
    """

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES


class TermCounter:
    """Counts term occurrences in a sequence of normalized words."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        entries = [(term, term) for term in sorted(terms)] + [
            (text, None) for text in exceptions
        ]
        for text, term in entries:
            if phrase := " ".join(normalize_words(text)):
                pattern = f" {phrase}" if text.endswith("*") else f" {phrase} "
                self.automaton.add_word(pattern, (len(pattern), term))
        self.automaton.make_automaton()

    def count(self, words: Sequence[str]) -> Counter[str]:
        """Count the occurrences of each term, excluding those inside exception phrases."""
        matches = (
            list(self.automaton.iter(f" {' '.join(words)} "))
            if len(self.automaton)
            else []
        )
        # Sort by descending end offset, so each exception precedes the terms it contains.
        matches.sort(key=lambda match: (-match[0], match[1][1] is not None))
        term_counts, exception_start = Counter(), math.inf
        for end, (length, term) in matches:
            if term is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                term_counts[term] += 1
        return term_counts


def per_hundred_words(value: float, word_count: int) -> float:
    """Normalize ``value`` to a smoothed rate per hundred words."""
    return 100 * value / (word_count + PADDING_WORDS)


class _Scorer:
    def __init__(self, lexicon: Lexicon):
        self.weights = dict(lexicon.weights)
        self.bias = lexicon.bias
        self.finder = TermCounter(lexicon.weights, lexicon.exceptions)

    def __call__(self, text: bytes) -> tuple[float, int, list[str]]:
        words = normalize_words(text.decode(errors="replace"))
        term_counts = self.finder.count(words)
        total_weight = math.fsum(
            self.weights[term] * count for term, count in term_counts.items()
        )
        log_odds = self.bias + per_hundred_words(total_weight, len(words))
        score = (1 + math.tanh(log_odds / 2)) / 2
        return score, int(score >= 0.5), sorted(term_counts)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each document independently on its full text, without a shuffle.

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and the matched
    ``terms``. Null or empty text is scored on the bias alone. IDs are passed through unchanged.
    """
    scorer = _Scorer(lexicon)
    return map_rows(
        docs.select(doc_id(), to_utf8_bytes()),
        lambda document_id, text: (document_id, *scorer(text)),
        "doc_id long, score double, predicted int, terms array<string>",
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Filter out documents that :func:`score_toxicity` classifies as toxic, keeping all columns."""
    scorer = _Scorer(lexicon)

    @arrow_udf("boolean")
    def is_toxic(texts: pa.Array) -> pa.Array:
        return pa.array([bool(scorer(text.as_py())[1]) for text in texts], pa.bool_())

    return docs.where(~is_toxic(to_utf8_bytes()))

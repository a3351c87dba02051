"""Train a toxicity lexicon from labelled documents.

Spark counts words and stems (prefixes) in a bounded sample and selects those most associated with
the toxic label as candidates. A logistic regression on their rates then fits the weights. Its L1
penalty favours one stem that covers many documents over the many rare words that happen to occur
in them, and leaves most candidates with zero weight.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    crc32,
    desc,
    explode,
    lit,
    substring,
    when,
    xxhash64,
)

from subtally.llm.documents import doc_id, to_utf8_bytes
from subtally.llm.folding import normalize_words
from subtally.llm.tasks import Chunk, map_chunks, map_rows, workspace
from subtally.llm.toxicity import (
    EXCEPTION_PHRASES,
    Lexicon,
    TermCounter,
    per_hundred_words,
)
from subtally.operators.reshaping import first_per_group, union_by_name
from subtally.storage.scratch import materialize

FOLDS = 5
STEM_LENGTHS = range(3, 11)
MAX_TERM_LENGTH = 40

# A candidate must be this many times as frequent in toxic texts as in non-toxic texts.
MIN_LIFT = 8

# L1 regularization strength, in log-likelihood per unit of weight.
L1_PENALTY = 0.05
MAX_ITERATIONS = 60


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. Null ids are never held out."""
    fold = crc32(doc_id().cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    valid_labels = labels.select(doc_id(), col("toxic").cast("int").alias("toxic"))
    valid_labels = valid_labels.where("doc_id is not null and toxic in (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = union_by_name(
        valid_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts = docs.select(doc_id(), to_utf8_bytes()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return first_per_group(texts, ["doc_id"], [xxhash64("text")]).select(
        "toxic", "text"
    )


def _sum_term_rates(chunk: Chunk) -> Iterator[tuple]:
    """Sum each word's rate over the texts in the chunk, grouped by label."""
    totals = [Counter(), Counter()]
    for toxic, text in chunk:
        words = normalize_words(text.decode(errors="replace"))
        unit_rate, label_totals = per_hundred_words(1, len(words)), totals[toxic]
        for word, count in Counter(words).items():
            label_totals[word] += unit_rate * count
    for toxic, label_totals in enumerate(totals):
        yield from ((word, toxic, rate) for word, rate in label_totals.items())


def _select_candidate_terms(
    sample: DataFrame, label_counts: dict[int, int], max_terms: int
) -> list[str]:
    """Select the words and stems with the highest mean rate in toxic relative to non-toxic texts.

    A stem must end at a branching point between toxic words. A shorter stem would cover no more of
    the sample and would cause false positives on harmless words that are absent from it.
    """
    word_rates = map_chunks(
        sample, _sum_term_rates, "word string, toxic int, rate double"
    )
    length = F.length("word")
    stems = [
        when(length >= stem_length, concat(substring("word", 1, stem_length), lit("*")))
        for stem_length in STEM_LENGTHS
    ]
    term = explode(array(when(length <= MAX_TERM_LENGTH, col("word")), *stems))
    toxic_rate, clean_rate = (
        F.sum(when(col("toxic") == label, col("rate")).otherwise(0))
        / label_counts[label]
        for label in (1, 0)
    )
    next_letter = when(
        col("toxic") == 1, F.ascii(substring("word", F.length("term"), 1))
    )
    is_branching = F.min(next_letter) < F.max(next_letter)
    ranked_terms = (
        word_rates.select(term.alias("term"), "*")
        .where("term is not null")
        .groupBy("term")
        .agg(
            F.round(toxic_rate - MIN_LIFT * clean_rate, 9).alias("merit"),
            is_branching.alias("forks"),
        )
        .where("merit > 0 and (forks or not endswith(term, '*'))")
        .orderBy(desc("merit"), F.length("term"), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]


def _extract_features(
    finder: TermCounter, numbers: dict[str, int], toxic: int, text: bytes
) -> tuple:
    words = normalize_words(text.decode(errors="replace"))
    term_counts = finder.count(words)
    rates = [per_hundred_words(count, len(words)) for count in term_counts.values()]
    return toxic, [numbers[term] for term in term_counts], rates


def fit_weights(
    labels: np.ndarray, columns: Sequence[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, float]:
    """Fit a non-negative lasso logistic regression by coordinate descent; return weights and bias.

    Each column is a sparse feature, given as the row indices and values of its non-zero entries.
    """
    bias = np.log(labels.sum() / (1 - labels).sum())
    weights, logits = np.zeros(len(columns)), np.full(len(labels), bias)

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray, penalty: float
    ) -> float:
        probs = (1 + np.tanh(logits[rows] / 2)) / 2
        gradient = (labels[rows] - probs) @ values - penalty
        step = gradient / ((probs * (1 - probs)) @ values**2 + 1e-9)
        return float(np.clip(step, -0.5, 0.5))

    for _ in range(MAX_ITERATIONS):
        for i, (rows, values) in enumerate(columns):
            step = max(newton_step(rows, values, L1_PENALTY), -weights[i])
            weights[i] += step
            logits[rows] += step * values
        step = newton_step(slice(None), np.ones(len(labels)), 0.0)
        bias, logits = bias + step, logits + step
    return weights, float(bias)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 5_000,
    max_terms: int = 1_000,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> Lexicon:
    """Fit a lexicon of at most ``max_terms`` terms to ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``rows_per_label`` documents per label by id hash. Only their labels and term
    rates are collected to the driver. Labels without an id, a text or a value of 0 or 1 are
    ignored, and an id with conflicting labels counts as toxic. If either class is missing, the
    lexicon is empty and flags nothing. A text with no matching terms is never predicted toxic.
    """
    with workspace(docs.sparkSession):
        sample = materialize(
            _sample_training_docs(docs, labels, rows_per_label), "labelled"
        )
        label_counts = dict(sample.groupBy("toxic").count().collect())
        terms = (
            _select_candidate_terms(sample, label_counts, max_terms)
            if len(label_counts) == 2
            else []
        )
        if not terms:
            return Lexicon({}, exceptions=exceptions)
        term_to_idx = {term: i for i, term in enumerate(terms)}
        featurize = partial(
            _extract_features, TermCounter(terms, exceptions), term_to_idx
        )
        features = map_rows(
            sample, featurize, "toxic int, terms array<int>, rates array<float>"
        )
        table = features.toArrow()

    doc_terms, rates = (table[name].combine_chunks() for name in ("terms", "rates"))
    term_idx = doc_terms.flatten().to_numpy()
    row_idx = doc_terms.value_parent_indices().to_numpy()
    rates = rates.flatten().to_numpy().astype(float)
    columns = [
        (row_idx[term_idx == i], rates[term_idx == i]) for i in range(len(terms))
    ]
    weights, bias = fit_weights(table["toxic"].to_numpy(), columns)
    term_weights = {
        term: weight for term, weight in zip(terms, weights.round(4).tolist()) if weight
    }
    return Lexicon(term_weights, min(round(bias, 4), -1.0), exceptions)

"""Quality filtering with thresholds that adapt to each language and source.

Typical word lengths and symbol ratios vary by language and source, so each signal's distribution
is summarised per group in a quantile sketch (DDSketch; Masson et al., 2019): a histogram whose
bucket bounds grow geometrically. Sketches merge by adding counts, which Spark does within and then
across tasks, and again to roll up to the language and corpus levels.

The thresholds are interquartile range (IQR) fences rather than fixed percentiles, so a group
without outliers loses no documents, and up to 25% outliers on either side cannot widen them much.
"""

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from subtally.llm.documents import doc_id, to_utf8_bytes
from subtally.llm.tasks import map_rows
from subtally.operators.joins import look_up
from subtally.operators.reshaping import named, explode_rows
from subtally.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Relative error bound for sketch quantiles. Values below SKETCH_MIN_VALUE are clamped to it.
SKETCH_RELATIVE_ACCURACY = 0.005
BUCKET_GROWTH_FACTOR = (1 + SKETCH_RELATIVE_ACCURACY) / (1 - SKETCH_RELATIVE_ACCURACY)
SKETCH_MIN_VALUE = 1e-6

# Aggregation levels for thresholds, from coarsest to finest.
CORPUS, LANGUAGE, SOURCE = range(3)


class Signal(NamedTuple):
    """A ratio of two counts that flags a document when too high or, if ``two_sided``, too low.

    ``min_spread`` is a lower bound on the interquartile range. Without it, a group in which most
    documents have no symbols would reject a document with a single ampersand.
    """

    count: str
    per: str
    min_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbol_share": Signal("n_symbols", "word_chars", 0.01),
    "non_letter_share": Signal("n_non_letters", "word_chars", 0.04),
    "capital_share": Signal("n_capitals", "word_chars", 0.04),
    "dup_line_share": Signal("n_dup_lines", "n_lines", 0.1),
    "repeat_word_share": Signal("n_repeat_words", "n_words", 0.08),
}


def _count_repeat_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(next_start - start, 3) for start, next_start in zip(starts, starts[1:])
    )


def _compute_text_counts(
    document: int | None, lang: str | None, source: str | None, text: bytes
) -> tuple:
    words = text.split()
    word_bytes = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols, n_capitals, n_non_letters = (
        len(word_bytes) - len(word_bytes.translate(None, char_class))
        for char_class in (SYMBOLS, CAPITALS, ASCII_NON_LETTERS)
    )
    sizes = len(words), len(word_bytes.decode(errors="replace")), len(lines)
    repeat_counts = len(lines) - len(set(lines)), _count_repeat_words(words)
    return (
        document,
        lang,
        source,
        *sizes,
        n_symbols,
        n_capitals,
        n_non_letters,
        *repeat_counts,
    )


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Compute each document's counts, ``SIGNALS`` (null if it has no words) and ``base_failed``."""
    group_columns = [col(name).cast("string") for name in ("lang", "source")]
    counts = map_rows(
        docs.select(doc_id(), *group_columns, to_utf8_bytes()),
        _compute_text_counts,
        "doc_id long, lang string, source string, n_words long, word_chars long, n_lines long, "
        "n_symbols long, n_capitals long, n_non_letters long, n_dup_lines long, "
        "n_repeat_words long",
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    signals = {
        name: try_divide(signal.count, signal.per) for name, signal in SIGNALS.items()
    }
    return counts.withColumns(
        {**signals, "base_failed": (n_words < MIN_WORDS) | is_repetitive}
    )


def sketch_signals(signals: DataFrame) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal``, as rows of ``bucket`` and ``count``.

    Documents that fail the base rules are excluded. To merge sketches, union their rows.
    """
    signal_buckets = explode_rows(
        {
            "signal": lit(name),
            "bucket": ceil(
                log(greatest(name, lit(SKETCH_MIN_VALUE)))
                / math.log(BUCKET_GROWTH_FACTOR)
            ),
        }
        for name in SIGNALS
    )
    bucketed = signals.where("not base_failed").select("lang", "source", signal_buckets)
    return bucketed.groupBy(bucketed.columns).count()


def _pool_key(level: int) -> Column:
    """Build the grouping key for an aggregation level. Using a struct makes joins null-safe."""
    lang = when(lit(level >= LANGUAGE), col("lang"))
    source = when(lit(level >= SOURCE), col("source"))
    return struct(*named({"level": lit(level), "lang": lang, "source": source}))


def compute_adaptive_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds for each ``pool`` and ``signal``.

    Each threshold is ``iqr_multiplier`` interquartile ranges below ``q1`` or above ``q3``. Pools
    with fewer than ``min_docs`` documents are excluded.
    """
    pools = explode(array(_pool_key(CORPUS), _pool_key(LANGUAGE), _pool_key(SOURCE)))
    grouped = sketches.withColumn("pool", pools).groupBy("pool", "signal", "bucket")
    window = Window.partitionBy("pool", "signal")
    ranked = grouped.agg(F.sum("count").alias("count")).withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "docs": F.sum("count").over(window),
        }
    )

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(when(col("rank") >= probability * col("docs"), col("bucket")))
        return 2 * F.pow(lit(BUCKET_GROWTH_FACTOR), bucket) / (BUCKET_GROWTH_FACTOR + 1)

    def get_setting(field: str) -> Column:
        values = [getattr(signal, field) for signal in SIGNALS.values()]
        return map_from_arrays(lit(list(SIGNALS)), lit(values))[col("signal")]

    margin = iqr_multiplier * greatest(col("q3") - col("q1"), get_setting("min_spread"))
    return (
        ranked.where(col("docs") >= min_docs)
        .groupBy("pool", "signal")
        .agg(estimate_quantile(0.25).alias("q1"), estimate_quantile(0.75).alias("q3"))
        .withColumn("low", when(get_setting("two_sided"), col("q1") - margin))
        .withColumn("high", col("q3") + margin)
    )


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Check each document against two base rules and its ``lang`` and ``source`` thresholds.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed`` (fewer than 50 words, including null
    text, or over half of the words in repeated trigrams), ``kept``, and ``failed_signals`` (the
    signals outside their thresholds). A value equal to a threshold passes.

    A null language or source forms its own group, and duplicate rows are counted separately. A
    group smaller than ``min_docs`` falls back to the language thresholds, then to the corpus
    thresholds. If the corpus is also too small, only the base rules apply.
    """
    signals = materialize(compute_quality_signals(docs), "measured")
    threshold_entry = struct("signal", struct("low", "high"))
    thresholds = compute_adaptive_thresholds(
        sketch_signals(signals), iqr_multiplier, min_docs
    ).groupBy("pool")
    thresholds = thresholds.agg(
        map_from_entries(collect_list(threshold_entry)).alias("own")
    )
    thresholds = materialize(thresholds, "fences")

    groups = signals.select("lang", "source").distinct().withColumn("fences", lit(None))
    for level in (SOURCE, LANGUAGE, CORPUS):
        groups = look_up(
            groups.withColumn("pool", _pool_key(level)), thresholds, ["pool"]
        )
        groups = groups.withColumn("fences", coalesce("fences", "own")).drop("own")
    groups = materialize(
        groups.select(_pool_key(SOURCE).alias("pool"), "fences"), "group-fences"
    )

    def flag_outlier(name: str) -> Column:
        value, bounds = col(name), col("fences")[name]
        return when((value < bounds["low"]) | (value > bounds["high"]), name)

    failed_signals = array_compact(array(*map(flag_outlier, SIGNALS)))
    with_thresholds = look_up(
        signals.withColumn("pool", _pool_key(SOURCE)), groups, ["pool"]
    )
    passes_checks = ~col("base_failed") & (size("failed_signals") == 0)
    return with_thresholds.withColumn("failed_signals", failed_signals).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_checks.alias("kept"),
        "failed_signals",
    )

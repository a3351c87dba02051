"""Line-level deduplication by exact match or by character or word edit distance.

Uses the symmetric delete algorithm: two lines within ``k`` edits become equal after deleting at
most ``k`` characters from each. Lines emit these *deletion variants* as hashed join keys, the edit
distance of each match is verified, and the earlier line is kept.

A line has as many variants as characters, so two lossless pruning steps run first. Exact duplicates
are collapsed. Then, since ``k`` edits leave one of a line's ``k + 1`` segments intact, a line that
shares no segment with another has no near duplicate and emits no variants.

The search runs once at character level and once at word level.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, combinations_with_replacement, islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from subtally.llm.documents import (
    DOC_KEY,
    doc_key,
    pack_rows,
    unpack_rows,
    to_utf8_bytes,
)
from subtally.llm.hashing import GOLDEN_GAMMA, mix64
from subtally.llm.tasks import Chunk, map_chunks, workspace
from subtally.operators.joins import look_up
from subtally.operators.reshaping import union_by_name
from subtally.storage.scratch import materialize

# Sort key for a line's position in the corpus; a smaller key means an earlier line.
LINE_KEY = (*DOC_KEY, "line_no")

# Approximate number of variants generated and passed to Spark per batch.
VARIANT_BATCH_SIZE = 100_000

# A line tokenized into characters or words.
TokenSequence = str | list[str]


class EditTolerance(NamedTuple):
    """Lines that ``split`` into at least ``shortest`` tokens match within distance ``edits``."""

    split: Callable[[bytes], TokenSequence]
    edits: int
    shortest: int


def _decode_chars(raw: bytes) -> str:
    return raw.decode(errors="replace")


def _split_words(raw: bytes) -> list[str]:
    return _decode_chars(raw).split()


def is_within_edit_distance(
    left: TokenSequence, right: TokenSequence, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_length + i :], right[prefix_length + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _encode_tokens(line: TokenSequence) -> np.ndarray:
    if isinstance(line, str):
        return np.frombuffer(line.encode("utf-32-le"), "<u4").astype(
            np.uint64
        ) + np.uint64(1)
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, line)), np.uint64, len(line)
    )


def _signed_hash(segment: TokenSequence, seed: int) -> int:
    text = segment if isinstance(segment, str) else " ".join(segment)
    return xxh3_64_intdigest(text.encode(), seed) - 2**63


def _get_segment_ranges(length: int, max_edits: int) -> list[tuple[int, int, int]]:
    """Return the ranges that may hold an intact segment of a shorter or equal-length match.

    Each range is (tag, start, end), where the tag encodes the match's length and the segment index.
    """
    ranges, num_segments = [], max_edits + 1
    for length_diff in range(min(max_edits, length) + 1):
        other_length = length - length_diff
        for i in range(num_segments):
            start = other_length * i // num_segments
            end = other_length * (i + 1) // num_segments
            # At least one intact segment has no more edits than segments on each side of it.
            edits_after = max_edits - i
            for shift in range(
                max(-i, length_diff - edits_after, -start),
                min(i, length_diff + edits_after) + 1,
            ):
                ranges.append(
                    (other_length * num_segments + i, start + shift, end + shift)
                )
    return ranges


def _explode_lines(reach: EditTolerance, ranges: dict, chunk: Chunk) -> Iterator[tuple]:
    tokenize, max_edits, min_tokens = reach
    for doc_order, text_hash, text in chunk:
        for line_no, raw in enumerate(map(bytes.strip, text.split(b"\n"))):
            line, segment_hashes = tokenize(raw), None
            if max_edits and len(line) >= min_tokens:
                if len(line) not in ranges:
                    ranges[len(line)] = _get_segment_ranges(len(line), max_edits)
                segment_hashes = [
                    _signed_hash(line[lo:hi], tag) for tag, lo, hi in ranges[len(line)]
                ]
            if raw:
                yield doc_order, text_hash, line_no, xxh3_128_digest(
                    raw
                ), segment_hashes


def _generate_deletion_variants(
    line: TokenSequence, max_edits: int, shared_segments: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a line's deletion variants as hashes and *gaps* (deletion positions).

    A polynomial hash makes the cost per variant independent of line length. Deleting any token in a
    run of equal tokens gives the same variant, so a gap is a range of positions in the variant,
    packed as two 32-bit integers. Deletions that would break every shared segment are skipped.
    """
    codes = _encode_tokens(line)
    terms = mix64(codes) * np.full(len(codes), GOLDEN_GAMMA, np.uint64).cumprod()
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), terms.cumsum()))
    inverse_powers = np.array(
        [pow(GOLDEN_GAMMA, -shift, 2**64) for shift in range(max_edits + 1)], np.uint64
    )
    run_bounds = np.flatnonzero(
        np.concatenate(([True], codes[1:] != codes[:-1], [True]))
    )
    _, starts, ends = zip(
        *(_get_segment_ranges(len(line), max_edits)[i] for i in shared_segments)
    )
    deletable_runs = np.flatnonzero(
        (run_bounds[:-1] < max(starts)) | (run_bounds[1:] > min(ends))
    ).tolist()

    yield prefix_sums[-1:], np.empty((1, 0), np.int64)
    for count in range(1, max_edits + 1):
        run_combinations = chain.from_iterable(
            combinations_with_replacement(deletable_runs, count)
        )
        while len(
            runs := np.fromiter(
                islice(run_combinations, VARIANT_BATCH_SIZE * count), np.int64
            )
        ):
            runs = runs.reshape(-1, count)
            same_run = runs[:, :, None] == runs[:, None]
            remaining = run_bounds[runs + 1] - run_bounds[runs] - same_run.sum(axis=2)
            is_valid = (remaining >= 0).all(axis=1)
            deleted = (run_bounds[runs] + np.tril(same_run, -1).sum(axis=2))[is_valid]
            deltas = (
                prefix_sums[deleted] * inverse_powers[:count]
                - prefix_sums[deleted + 1] * inverse_powers[1:][:count]
            )
            hashes = prefix_sums[-1:] * inverse_powers[count] + deltas.sum(axis=1)
            gap_starts = deleted - np.arange(count)
            yield hashes, (gap_starts << 32) + gap_starts + remaining[is_valid]


def _to_record_batch(
    buffer: list[tuple[bytes, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    digests, hashes, gaps = zip(*buffer)
    parent_indices = np.repeat(np.arange(len(buffer)), [len(arr) for arr in hashes])
    offsets = np.append(
        0, np.array([arr.shape[1] for arr in gaps])[parent_indices].cumsum()
    )
    return pa.record_batch(
        {
            "digest": pa.array(digests).take(parent_indices),
            "variant": np.concatenate(hashes).view(np.int64),
            "gaps": pa.ListArray.from_arrays(offsets, np.concatenate(gaps, axis=None)),
        }
    )


def _emit_variants(
    reach: EditTolerance, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for digest, raw, shared_segments in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        for hashes, gaps in _generate_deletion_variants(
            reach.split(raw.as_py()), reach.edits, shared_segments.as_py()
        ):
            buffer.append((digest.as_py(), hashes, gaps))
            if (num_buffered := num_buffered + len(hashes)) >= VARIANT_BATCH_SIZE:
                yield _to_record_batch(buffer)
                buffer, num_buffered = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _edit_distance_from_gaps(left_gaps: Column, right_gaps: Column) -> Column:
    """Count one edit per gap in either line, treating an overlapping pair as one substitution."""

    def overlaps(left: Column, right: Column) -> Column:
        start = greatest(shiftright(left, 32), shiftright(right, 32))
        return start <= least(left % 2**32, right % 2**32)

    def remove_first_overlap(unmatched: Column, gap: Column) -> Column:
        match_pos = array_position(
            transform(unmatched, lambda other: overlaps(gap, other)), True
        )
        return F.filter(unmatched, lambda _, index: index + 1 != match_pos)

    return size(left_gaps) + size(
        aggregate(left_gaps, right_gaps, remove_first_overlap)
    )


def _extract_candidate_lines(chunk: Chunk) -> Iterator[tuple]:
    for text, candidates in chunk:
        lines = text.split(b"\n")
        for line in candidates:
            line_key = line["place"]
            yield line["digest"], line_key, line["shared"], lines[
                line_key["line_no"]
            ].strip()


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment with another line, including their text."""
    segments = distinct_lines.select(
        "digest", "place", posexplode("pieces").alias("number", "piece")
    )
    shared_segments = (
        segments.groupBy("piece").count().where("count > 1").select("piece")
    )
    candidates_by_doc = (
        look_up(
            segments,
            materialize(shared_segments, "shared-pieces"),
            ["piece"],
            "left_semi",
        )
        .groupBy("digest", "place")
        .agg(collect_list("number").alias("shared"))
        .groupBy(*[col("place")[name].alias(name) for name in DOC_KEY])
        .agg(collect_list(struct("digest", "place", "shared")).alias("wanted"))
    )
    joined = look_up(
        texts, materialize(candidates_by_doc, "wanted-lines"), DOC_KEY, "inner"
    )
    line_key_type = distinct_lines.schema["place"].dataType.simpleString()
    schema = f"digest binary, place {line_key_type}, shared array<int>, line binary"
    return map_chunks(
        joined.select("text", "wanted"), _extract_candidate_lines, schema
    ).distinct()


def _match_variants(candidates: DataFrame, reach: EditTolerance) -> DataFrame:
    """Join on variants to pair each ``digest`` with ``earlier`` lines within the edit tolerance.

    Lines with the same variant and gaps are equally close to any other line through that variant,
    so only the earliest is used as a representative. This avoids generating all pairs in a bucket.
    """
    partitioned = candidates.select("digest", "line", "shared").repartition("digest")
    schema = "digest binary, variant long, gaps array<long>"
    variants = materialize(
        partitioned.mapInArrow(partial(_emit_variants, reach), schema), "variants"
    )
    line_id = xxhash64("digest")
    shared = variants.groupBy("variant").agg(
        (F.min(line_id) < F.max(line_id)).alias("shared")
    )
    shared = materialize(shared.where("shared").select("variant"), "shared-variants")
    matches = look_up(variants, shared, ["variant"], "left_semi")
    matches = materialize(
        matches.join(candidates.select("digest", "place"), "digest"), "matches"
    )

    representatives = (
        matches.groupBy("variant", "gaps")
        .agg(F.min(struct("place", "digest", "gaps")).alias("offer"))
        .groupBy("variant")
        .agg(collect_list("offer").alias("offers"))
    )

    def is_earlier_match(representative: Column) -> Column:
        distance = _edit_distance_from_gaps(col("gaps"), representative["gaps"])
        return (representative["place"] < col("place")) & (distance <= reach.edits)

    earlier = array_min(F.filter("offers", is_earlier_match))["digest"].alias("earlier")
    joined = look_up(
        matches, materialize(representatives, "offers"), ["variant"], "inner"
    )
    return joined.select("digest", earlier).dropna().distinct()


def _verify_candidate_pairs(reach: EditTolerance, chunk: Chunk) -> Iterator[tuple]:
    for digest, *pair in chunk:
        if is_within_edit_distance(*map(reach.split, pair), reach.edits):
            yield (digest,)


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, reach: EditTolerance
) -> DataFrame:
    """Return the ``digest`` of lines within the edit tolerance of an earlier, different line."""
    candidates = materialize(_find_candidate_lines(texts, distinct_lines), "suspects")
    lines = candidates.select("digest", "line")
    pairs = materialize(
        _match_variants(candidates, reach).join(lines, "digest"), "line-pairs"
    )
    pairs = look_up(pairs, lines.toDF("earlier", "earlier_line"), ["earlier"], "inner")
    verify = partial(_verify_candidate_pairs, reach)
    return map_chunks(
        pairs.select("digest", "line", "earlier_line"), verify, "digest binary"
    )


def _find_duplicate_line_keys(texts: DataFrame, reach: EditTolerance) -> DataFrame:
    """Return the ``LINE_KEY`` of every exact or near duplicate of an earlier line."""
    with workspace(texts.sparkSession) as persist_result:
        lines = map_chunks(
            texts,
            partial(_explode_lines, reach, {}),
            "doc_order long, text_hash long, line_no int, digest binary, pieces array<long>",
        )
        lines = materialize(
            lines.withColumn("place", struct(*LINE_KEY)).drop(*LINE_KEY), "lines"
        )
        distinct_lines = lines.groupBy("digest").agg(
            F.min("place").alias("place"),
            first("pieces").alias("pieces"),
            F.count("*").alias("copies"),
        )
        distinct_lines = materialize(distinct_lines, "distinct-lines")

        # Remove every occurrence except ``original``, which is null for near duplicates.
        duplicates = distinct_lines.where("copies > 1").select(
            "digest", col("place").alias("original")
        )
        if reach.edits:
            near_duplicates = _find_near_duplicate_lines(
                texts, distinct_lines, reach
            ).distinct()
            duplicates = union_by_name(
                [duplicates, materialize(near_duplicates, "near-repeats")]
            )
        duplicate_keys = (
            look_up(lines.select("digest", "place"), duplicates, ["digest"], "inner")
            .where("not (place <=> original)")
            .select("place.*")
        )
        return persist_result(duplicate_keys, "repeated-places")


def _find_lines_to_remove(
    texts: DataFrame, tolerances: list[EditTolerance]
) -> DataFrame:
    """Return the line numbers to remove, as ``removed_lines``, for each affected document."""
    with workspace(texts.sparkSession) as persist_result:
        line_keys = union_by_name(
            [_find_duplicate_line_keys(texts, tolerance) for tolerance in tolerances]
        )
        line_numbers = sort_array(collect_set("line_no")).alias("removed_lines")
        return persist_result(
            line_keys.groupBy(*DOC_KEY).agg(line_numbers), "removed-lines"
        )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 10,
    max_word_edits: int = 0,
    min_words: int = 5,
) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier line.

    Lines are split on line feeds, trimmed for comparison, and ordered by ``doc_id`` then position.
    Matching uses the original input, so a removed line still counts as an earlier line. Lines under
    ``min_chars`` characters, where one edit changes the meaning, must match exactly. Blank lines
    are kept. The cost grows as the line length to the power of ``max_edits``.

    A line is also removed if it is within ``max_word_edits`` word edits of an earlier line and both
    have at least ``min_words`` words. Words are split on whitespace.

    Returns the input columns with ``text`` deduplicated (nulls stay null), plus ``removed_lines``,
    the zero-based line numbers. Rows with a null id sort last. Rows that share an id are ordered by
    text hash; if that also matches, they are treated as one document and get the same result.
    """
    if max_edits < 0 or max_word_edits < 0:
        raise ValueError("max_edits and max_word_edits must not be negative")
    tolerances = [EditTolerance(_decode_chars, max_edits, min_chars)]
    if max_word_edits:
        tolerances.append(
            EditTolerance(_split_words, max_word_edits, max(min_words, 1))
        )
    removals = _find_lines_to_remove(
        docs.select(*doc_key(), to_utf8_bytes()), tolerances
    )
    docs_with_removals = look_up(pack_rows(docs, *doc_key()), removals, DOC_KEY)
    text = col("row.text").cast("string")

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda i: get(lines, i)), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    deduped_text = transform(array(F.split(text, "\n")), drop_removed_lines)[0]
    result_cols = {
        "text": when(col("removed_lines").isNull(), text).otherwise(deduped_text),
        "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
    }
    return unpack_rows(docs_with_removals, result_cols)

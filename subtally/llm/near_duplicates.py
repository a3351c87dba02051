"""Detect near-duplicate documents with HyperMinHash and verify them on their full shingle sets.

1. Sketch each text once and deduplicate documents with identical shingle sets.
2. Split the registers into LSH bands. Sets that match on a whole band share a bucket.
3. Cluster candidate pairs within buckets by the corrected similarity estimate, without the text.
4. Group the texts by cluster and verify edges with the exact Jaccard similarity.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from subtally.llm import hyperminhash
from subtally.llm.components import find_connected_components, find_min_id_components
from subtally.llm.documents import (
    DOC_KEY,
    doc_id,
    doc_key,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
    to_utf8_bytes,
)
from subtally.llm.hashing import hash_windows, hash_words
from subtally.llm.spanning import build_spanning_edges
from subtally.llm.tasks import map_rows, workspace
from subtally.operators.joins import look_up
from subtally.operators.reshaping import union_by_name
from subtally.storage.scratch import materialize

# Maximum probability that a pair exactly at the threshold shares no band.
MAX_FALSE_NEGATIVE_RATE = 1e-5


def registers_per_band(threshold: float) -> int:
    """Return the longest (most selective) band within ``MAX_FALSE_NEGATIVE_RATE``: 6 for 0.8."""
    return max(
        (
            length
            for length in range(1, hyperminhash.BUCKETS + 1)
            if (1 - threshold**length) ** (hyperminhash.BUCKETS // length)
            <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct lowercase ``width``-word shingles. A shorter text is a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def _sketch_document(
    width: int, lenders: np.ndarray, key: int, node: int | None, text: bytes
) -> tuple:
    words = text.lower().split()
    if not words:
        return key, node, 0, None, None
    hashes = np.sort(hash_windows(hash_words(words), min(width, len(words))))
    hashes = hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
    digest = xxh3_128_digest(hashes.tobytes())
    return key, node, len(hashes), digest, hyperminhash.build_sketch(hashes, lenders)


class _SketchMatcher:
    """Matches shingle sets that may reach the threshold, based on their sizes and sketches."""

    def __init__(self, percent: int, items: Sequence[dict]):
        self.percent = percent
        self.sizes = np.array([item["n_shingles"] for item in items])
        self.registers = hyperminhash.deserialize_sketches(
            [item["sketch"] for item in items]
        )

    def likely(self, index: int, candidates: np.ndarray) -> np.ndarray:
        size = self.sizes[index]
        sizes = self.sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, sizes) >= self.percent * np.maximum(size, sizes)
        ]
        sketch = self.registers[index]
        sketches = self.registers[candidates]
        threshold = self.percent / 100
        return candidates[
            hyperminhash.may_reach_threshold(
                threshold, sketch, size, sketches, self.sizes[candidates]
            )
        ]

    def linked(self, index: int, candidate: int) -> bool:
        return True


class _ShingleMatcher(_SketchMatcher):
    """Matches shingle sets whose exact Jaccard similarity reaches the threshold."""

    def __init__(self, percent: int, width: int, items: Sequence[dict]):
        super().__init__(percent, items)
        self.sets = [extract_shingles(item["text"], width) for item in items]

    def linked(self, index: int, candidate: int) -> bool:
        left = self.sets[index]
        right = self.sets[candidate]
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the lowest-id document for each shingle set, with the set's number of ``copies``."""
    representative = F.min(struct("node", "key", "n_shingles", "sketch")).alias(
        "earliest"
    )
    deduplicated = sketches.groupBy("digest").agg(
        representative, count("*").alias("copies")
    )
    return deduplicated.select("digest", "copies", "earliest.*")


def _find_candidate_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the bucket id (``group``) and ``key`` for members of LSH buckets of two or more."""
    band_length = registers_per_band(threshold)
    band_bytes = band_length * hyperminhash.REGISTER_BYTES
    starts = lit(
        [1 + band * band_bytes for band in range(hyperminhash.BUCKETS // band_length)]
    )
    bands = sketches.select("key", "sketch", explode(starts).alias("start"))
    bucket = xxhash64("start", substring("sketch", col("start"), band_bytes))
    bands = bands.select(bucket.alias("group"), "key")

    # Very similar documents collide in most bands, so deduplicate buckets with identical members.
    unique_buckets = (
        bands.groupBy("group")
        .agg(count("*").alias("members"), bit_xor("key").alias("roll"))
        .where("members > 1")
        .groupBy("members", "roll")
        .agg(F.min("group").alias("group"))
    )
    return look_up(
        bands,
        materialize(unique_buckets.select("group"), "buckets"),
        ["group"],
        "left_semi",
    )


def _find_candidate_clusters(sketches: DataFrame, percent: int) -> DataFrame:
    """Return the ``key`` and cluster id (``group``) of each set that may have a near duplicate."""
    buckets = _find_candidate_buckets(sketches, percent / 100)
    members = buckets.join(sketches, "key").select(
        "group",
        "key",
        col("key").alias("node"),
        F.length("sketch").alias("size"),
        struct("n_shingles", "sketch").alias("item"),
    )
    edges = build_spanning_edges(members, partial(_SketchMatcher, percent))
    return find_connected_components(edges).toDF("key", "group")


def _find_verified_edges(
    texts: DataFrame, sketches: DataFrame, clusters: DataFrame, percent: int, width: int
) -> DataFrame:
    candidates = look_up(texts, clusters, ["key"], "inner").dropDuplicates(["key"])
    members = candidates.join(
        sketches.select("key", "n_shingles", "sketch"), "key"
    ).select(
        "group",
        "key",
        "node",
        (F.length("sketch") + F.length("text")).alias("size"),
        struct("n_shingles", "sketch", "text").alias("item"),
    )
    return build_spanning_edges(members, partial(_ShingleMatcher, percent, width))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that is the document's own id). There are no false positive
    edges. The false negative rate is about 1 in 100,000 for pairs exactly at the threshold, and
    far lower for more similar pairs.

    Texts without words never match. Neither do rows with a null id, which are kept and have a null
    component. Rows that share an id are one node of the graph and get the same component.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    texts = docs.select(
        xxhash64(*doc_key()).alias("key"), doc_id().alias("node"), to_utf8_bytes()
    )
    sketch_fn = partial(
        _sketch_document, shingle_words, hyperminhash.build_densification_order()
    )
    schema = "key long, node long, n_shingles long, digest binary, sketch binary"

    with workspace(docs.sparkSession) as persist_result:
        sketches = materialize(map_rows(texts, sketch_fn, schema), "sketches")
        eligible = sketches.where("node is not null and n_shingles > 0")
        deduplicated = materialize(_deduplicate_shingle_sets(eligible), "sets")
        clusters = _find_candidate_clusters(deduplicated, percent)
        near_edges = _find_verified_edges(
            texts, deduplicated, clusters, percent, shingle_words
        )
        representatives = deduplicated.where("copies > 1").select(
            "digest", col("node").alias("other")
        )
        exact_edges = look_up(
            eligible.select("digest", "node"), representatives, ["digest"], "inner"
        )
        exact_edges = exact_edges.where("node != other").select(
            col("node").alias("one"), "other"
        )
        components = find_min_id_components(union_by_name([near_edges, exact_edges]))

        component_id = coalesce("component_id", "node")
        result = look_up(
            sketches.select("node", "n_shingles"), components, ["node"]
        ).select(
            col("node").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("node")).alias("kept"),
        )
        return persist_result(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the documents marked ``kept`` by :func:`find_near_duplicates`, with all columns.

    Rows with the same id and text are deduplicated.
    """
    duplicates = find_near_duplicates(docs, shingle_words, percent).where("not kept")
    duplicates = duplicates.select(col("doc_id").alias("doc_order"))
    retained = look_up(
        pack_rows(docs, *doc_key()), duplicates, ["doc_order"], "left_anti"
    )
    return unpack_rows(deduplicate_by_key(retained, DOC_KEY))

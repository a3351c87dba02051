"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each document is split into non-overlapping *reference blocks* of half a window, so every window
contains a complete block. A duplicate window therefore contains a block of its source document at
some offset.

1. **Probe.** Index the reference blocks and look up every word n-gram of the same length. Each
   probe shuffles about six bytes.
2. **Extend.** Send the words around each matched block to the later document, and extend the hit
   in both directions to a maximal exact match.
3. **Remove.** Drop matches that are at least one window long.

A block that occurs in thousands of documents would require pairwise extension against all of them.
Instead, these *hot* anchors are expanded into the windows that contain them, and the windows are
matched by a 96-bit fingerprint. This gives the same result with linear work.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, expr, length, struct
from xxhash import xxh3_128_digest

from subtally.llm.documents import DOC_KEY, doc_id, doc_key, to_utf8_bytes
from subtally.llm.hashing import hash_windows, hash_words, mix64
from subtally.llm.packets import (
    ADDRESS_COLUMNS,
    PACKET_SCHEMA,
    Packet,
    shuffle_and_match,
    collect_bitmap,
    encode_packets,
    decode_bitmap,
)
from subtally.llm.tasks import Chunk, map_chunks, map_rows, workspace
from subtally.operators.joins import join_salted
from subtally.operators.reshaping import union_by_name
from subtally.operators.skew import hot_keys
from subtally.storage.scratch import materialize

TEXT_BYTES_PER_CHUNK = 2 * 1024 * 1024
TEXT_BYTES_PER_BUCKET = 12 * 1024 * 1024

# A block with at least this many occurrences is treated as hot.
HOT_BLOCK_THRESHOLD = 5

# Number of bitmap cells whose hits share one source excerpt.
CELLS_PER_EXCERPT = 16

# Entry kinds. When a block is hot within a chunk, its occurrences are sent as SETTLED (already
# resolved) and a single SPEAKER entry represents them in the index.
SPEAKER, REFERENCE, PROBE, SETTLED = range(4)
ANCHOR_HASH_DTYPE = np.dtype("<u4")
WINDOW_DIGEST_DTYPE = np.dtype([("route", "<u4"), ("mark", "S12")])

# ``shift`` is the word offset from a hit to its block in the source. A hot anchor is its own source.
SOURCE_KEY = ("source_order", "source_hash")
HIT_COLUMNS = (*ADDRESS_COLUMNS, *SOURCE_KEY, "shift")


def _deduplicate_chunk(chunk: Chunk) -> Chunk:
    return list({row[:2]: row for row in chunk}.values())


def _pack_resolved_entries(addresses: np.ndarray, bucket_count: int) -> Iterator[tuple]:
    """Encode resolved entries, partitioned by document because their hashes are the hot keys."""
    buckets = mix64(addresses[:2].sum(axis=0).view(np.uint64)) % np.uint64(bucket_count)
    return encode_packets(SETTLED, buckets, np.empty((len(buckets), 0)), addresses)


def _emit_probes(block: int, bucket_count: int, chunk: Chunk) -> Iterator[tuple]:
    """Route each ``block``-word n-gram to its hash bucket, only once if it is hot in this chunk."""
    doc_orders, text_hashes, texts = zip(*_deduplicate_chunk(chunk))
    word_hashes = [hash_words(text.split()) for text in texts]
    lengths = np.array([len(doc_hashes) for doc_hashes in word_hashes])
    num_ngrams = np.maximum(lengths - block + 1, 0)
    positions = np.arange(num_ngrams.sum()) - np.repeat(
        num_ngrams.cumsum() - num_ngrams, num_ngrams
    )
    chunk_offsets = positions + np.repeat(lengths.cumsum() - lengths, num_ngrams)
    hashes = hash_windows(np.concatenate(word_hashes), block)[chunk_offsets]
    addresses = np.vstack(
        [np.repeat([doc_orders, text_hashes], num_ngrams, axis=1), positions]
    )

    kinds = np.where(positions % block == 0, REFERENCE, PROBE)
    sort_idx = np.argsort(hashes)
    group_starts = np.flatnonzero(
        np.diff(hashes[sort_idx], prepend=~hashes[sort_idx[:1]])
    )
    counts = np.diff(group_starts, append=len(sort_idx))
    hot_idx = sort_idx[np.repeat(counts >= HOT_BLOCK_THRESHOLD, counts)]
    kinds[hot_idx], kinds[sort_idx[group_starts[counts >= HOT_BLOCK_THRESHOLD]]] = (
        SETTLED,
        SPEAKER,
    )

    yield from _pack_resolved_entries(addresses[:, np.sort(hot_idx)], bucket_count)
    for kind in (SPEAKER, REFERENCE, PROBE):
        kind_hashes = hashes[kinds == kind]
        buckets = (kind_hashes >> np.uint64(32)) * np.uint64(bucket_count) >> np.uint64(
            32
        )
        yield from encode_packets(
            kind,
            buckets,
            kind_hashes.astype(ANCHOR_HASH_DTYPE),
            addresses[:, kinds == kind],
        )


def _build_hits(addresses: np.ndarray, source_addresses: np.ndarray) -> np.ndarray:
    return np.vstack(
        [addresses, source_addresses[:2], source_addresses[2] - addresses[2]]
    )


def _pair_occurrences(entries: list[Packet]) -> Iterator[np.ndarray]:
    """Pair each block occurrence with its references in earlier documents, or itself if hot."""
    kinds = np.concatenate([np.full(len(hashes), kind) for kind, hashes, _ in entries])
    hashes = np.concatenate([hashes for _, hashes, _ in entries])
    addresses = np.hstack([addresses for *_, addresses in entries])
    sort_idx = np.lexsort([addresses[0], hashes])
    kinds, hashes, addresses = kinds[sort_idx], hashes[sort_idx], addresses[:, sort_idx]
    block_ids = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    is_hot = (
        np.bincount(block_ids, np.where(kinds == SPEAKER, HOT_BLOCK_THRESHOLD, 1))[
            block_ids
        ]
        >= HOT_BLOCK_THRESHOLD
    )

    yield _build_hits(addresses[:, is_hot], addresses[:, is_hot])
    reference_idx = np.flatnonzero((kinds == REFERENCE) & ~is_hot)
    for offset in range(1, HOT_BLOCK_THRESHOLD - 1):
        candidate_idx = np.minimum(reference_idx + offset, len(block_ids) - 1)
        is_hit = block_ids[candidate_idx] == block_ids[reference_idx]
        is_hit &= addresses[0, candidate_idx] > addresses[0, reference_idx]
        yield _build_hits(
            addresses[:, candidate_idx[is_hit]], addresses[:, reference_idx[is_hit]]
        )


def _match_probes(packets: Iterator[Packet]) -> Iterator[np.ndarray]:
    """Index a bucket's blocks, which arrive first, then look up its probes as they stream in."""
    entries, index = [], None
    for kind, hashes, addresses in packets:
        if kind == SETTLED:
            yield _build_hits(addresses, addresses)
        elif kind != PROBE:
            entries.append((kind, hashes, addresses))
        elif entries:
            if index is None:
                index = np.sort(
                    np.concatenate([block_hashes for _, block_hashes, _ in entries])
                )
            is_hit = index.take(np.searchsorted(index, hashes), mode="clip") == hashes
            if is_hit.any():
                entries.append((kind, hashes[is_hit], addresses[:, is_hit]))
    if entries:
        yield from _pair_occurrences(entries)


def _emit_excerpts(block: int, window: int, chunk: Chunk) -> Iterator[tuple]:
    """Emit source excerpts for later documents, covering every window around their hits."""
    for doc_order, _, text, requests in _deduplicate_chunk(chunk):
        words = text.split()
        for request in requests:
            if request["doc_order"] != doc_order:
                hits = np.sort(decode_bitmap(request["bitmap"]))
                shift = request["shift"]
                start = max(hits[0] + block - window, 0, -shift)
                excerpt = b" ".join(words[start + shift : hits[-1] + shift + window])
                yield request["doc_order"], request["text_hash"], (start, hits, excerpt)


def extend_hits(
    words: list[bytes], start: int, hits: list[int], source: bytes
) -> np.ndarray:
    """Extend each hit in both directions to a maximal exact match with the source.

    The source excerpt is aligned with the document at word offset ``start``. Returns a two-row
    array of match start and end offsets.
    """
    source_words = source.split()
    is_mismatch = np.fromiter(
        map(ne, words[start : start + len(source_words)], source_words), bool
    )
    boundaries = start + np.concatenate(
        ([-1], np.flatnonzero(is_mismatch), [len(is_mismatch)])
    )
    end_idx = np.unique(np.searchsorted(boundaries, hits))
    return np.stack([boundaries[end_idx - 1] + 1, boundaries[end_idx]])


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    opened, closed = (
        np.bincount(pos.clip(0, size), minlength=size + 1) for pos in (starts, ends)
    )
    return (opened - closed).cumsum()[:size] > 0


def _hash_hot_windows(block: int, window: int, row: tuple) -> tuple[np.ndarray, bytes]:
    """Return the address and digest of each window in a document that contains a hot anchor."""
    doc_order, text_hash, text, requests = row
    hot_bitmaps = [
        request["bitmap"] for request in requests if request["doc_order"] == doc_order
    ]
    anchors = decode_bitmap([*chain(*hot_bitmaps)])
    words = text.split() if hot_bitmaps else []
    num_windows = max(len(words) - window + 1, 0)
    starts = np.flatnonzero(
        _coverage_mask(anchors + block - window, anchors + 1, num_windows)
    )
    byte_offsets = np.concatenate(
        ([0], (np.fromiter(map(len, words), np.int64) + 1).cumsum())
    )
    slices = map(
        slice,
        byte_offsets[starts].tolist(),
        (byte_offsets[starts + window] - 1).tolist(),
    )
    digests = b"".join(map(xxh3_128_digest, map(b" ".join(words).__getitem__, slices)))
    return np.stack(np.broadcast_arrays(doc_order, text_hash, starts)), digests


def _seen_earlier(fingerprints: np.ndarray, doc_orders: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the fingerprints that also occur in an earlier document."""
    encoded = pa.array(
        fingerprints.copy(), pa.binary(fingerprints.itemsize)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_order = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_order, codes, doc_orders)
    return doc_orders > min_doc_order[codes]


def _emit_windows(
    block: int, window: int, bucket_count: int, chunk: Chunk
) -> Iterator[tuple]:
    """Resolve duplicate windows within the chunk, so only the earliest are emitted as probes."""
    addresses, digests = zip(
        *(_hash_hot_windows(block, window, row) for row in _deduplicate_chunk(chunk))
    )
    addresses = np.hstack(addresses)
    digests = np.frombuffer(b"".join(digests), WINDOW_DIGEST_DTYPE)
    is_duplicate = _seen_earlier(digests["mark"], addresses[0])
    yield from _pack_resolved_entries(addresses[:, is_duplicate], bucket_count)
    probes = digests[~is_duplicate]
    yield from encode_packets(
        PROBE,
        probes["route"] % bucket_count,
        probes["mark"],
        addresses[:, ~is_duplicate],
    )


def _match_windows(packets: Iterator[Packet]) -> Iterator[np.ndarray]:
    all_fingerprints, all_addresses = [], []
    for kind, fingerprints, addresses in packets:
        if kind == SETTLED:
            yield addresses
        else:
            all_fingerprints.append(fingerprints)
            all_addresses.append(addresses)
    if all_fingerprints:
        addresses = np.hstack(all_addresses)
        all_addresses.clear()
        yield addresses[
            :, _seen_earlier(np.concatenate(all_fingerprints), addresses[0])
        ]


def _build_excerpt_requests(hits_df: DataFrame) -> DataFrame:
    """Group hits into excerpt requests per source document. Each block has at most a few hits."""
    excerpt_index = expr(f"cell div {CELLS_PER_EXCERPT}")
    return (
        hits_df.groupBy(*SOURCE_KEY, *DOC_KEY, "shift", excerpt_index)
        .agg(collect_bitmap())
        .groupBy(*SOURCE_KEY)
        .agg(collect_list(struct(*DOC_KEY, "shift", "bitmap")))
        .toDF(*DOC_KEY, "requests")
    )


def _find_passage_matches(
    texts_df: DataFrame, hot: DataFrame, window: int
) -> DataFrame:
    """Return each document's source ``excerpts`` and a ``bitmap`` of its duplicate hot windows."""
    spark = texts_df.sparkSession
    block = (window + 1) // 2
    text_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    bucket_count = max(math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET), parallelism)

    with workspace(spark) as persist_result:
        emit_probes = partial(_emit_probes, block, bucket_count)
        probes_df = map_chunks(
            texts_df, emit_probes, PACKET_SCHEMA, TEXT_BYTES_PER_CHUNK
        )
        hits_df = shuffle_and_match(
            probes_df, bucket_count, ANCHOR_HASH_DTYPE, _match_probes, HIT_COLUMNS
        )
        requests_df = materialize(_build_excerpt_requests(hits_df), "requests")
        sources_df = join_salted(texts_df, requests_df, DOC_KEY, "inner", hot)
        sources_df = materialize(
            sources_df.select(*DOC_KEY, "text", "requests"), "sources"
        )

        excerpts_df = map_chunks(
            sources_df,
            partial(_emit_excerpts, block, window),
            "doc_order long, text_hash long, "
            "excerpt struct<start:long, hits:array<long>, source:binary>",
        )
        emit_windows = partial(_emit_windows, block, window, bucket_count)
        windows_df = map_chunks(
            sources_df, emit_windows, PACKET_SCHEMA, TEXT_BYTES_PER_CHUNK
        )
        duplicates_df = shuffle_and_match(
            windows_df, bucket_count, WINDOW_DIGEST_DTYPE["mark"], _match_windows
        )
        matches_df = union_by_name([excerpts_df, duplicates_df]).groupBy(*DOC_KEY)
        matches_df = matches_df.agg(
            collect_set("excerpt").alias("excerpts"), collect_bitmap()
        )
        return persist_result(matches_df, "findings")


def _remove_matched_spans(
    window: int,
    document: int | None,
    text: bytes,
    excerpts: list[dict] | None,
    bitmap: list[int] | None,
) -> tuple:
    words = text.split()
    if not excerpts and not bitmap:
        return document, len(words), 0, [], b" ".join(words)
    spans = [extend_hits(words, **excerpt) for excerpt in excerpts]
    spans = np.hstack([*spans, decode_bitmap(bitmap) + [[0], [window]]])
    is_removed = _coverage_mask(*spans[:, spans[1] - spans[0] >= window], len(words))
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist()
    kept_text = b" ".join(compress(words, (~is_removed).tolist()))
    return (
        document,
        len(words),
        int(is_removed.sum()),
        list(zip(bounds[::2], bounds[1::2])),
        kept_text,
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed word ranges,
    ``start`` inclusive and ``end`` exclusive) and ``kept_text`` (the remaining words, joined by
    single spaces). Windows are matched against the input, so a removed passage still counts as an
    earlier occurrence.

    Duplicates within a document, or between rows with the same ID, are retained. Rows with a null
    ID sort last: their passages can be removed, but never cause removals from other rows. Null
    text is treated as empty.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts_df = docs.select(*doc_key(), to_utf8_bytes())
    hot_keys_df = materialize(hot_keys(texts_df, DOC_KEY), "repeated-rows")
    matches_df = _find_passage_matches(texts_df, hot_keys_df, window)
    joined_df = join_salted(
        docs.select(*doc_key(), doc_id(), to_utf8_bytes()),
        matches_df,
        DOC_KEY,
        hot=hot_keys_df,
    )
    result_df = map_rows(
        joined_df.select("doc_id", "text", "excerpts", "bitmap"),
        partial(_remove_matched_spans, window),
        "doc_id long, n_words long, n_removed long, spans array<struct<start:long, end:long>>, "
        "kept_text binary",
    )
    return result_df.withColumn("kept_text", col("kept_text").cast("string"))

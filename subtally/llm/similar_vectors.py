"""Find near-duplicate embeddings by joining on spherical-cap filters, then comparing exactly.

Identical vectors are deduplicated into one row with a count. Each vector passes dozens of filters,
so only a short signature is shuffled to all of them; the full vector is shuffled only to filters
where the signature has a candidate match. Vectors are then compared by matrix multiplication in
tiles of bounded size. A tile emits one row per linked vector rather than per pair. A pair is
counted only in its first shared filter, so counts can be summed across tiles.

A large cluster of near-duplicates would still produce many tiles. To handle this skew, vectors
within half the threshold angle of an oversized filter's centroid form a *core*. By the triangle
inequality they are all linked to each other, so their links are counted in aggregate and they are
compared only with vectors outside the core.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    listagg,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from subtally.llm import sign_bits
from subtally.llm.cap_filters import CapFilters, design_filters
from subtally.llm.components import label_components, find_min_id_components
from subtally.llm.tasks import Chunk, map_chunks, map_groups, map_rows, workspace
from subtally.operators.joins import look_up
from subtally.operators.reshaping import union_by_name
from subtally.storage.scratch import materialize

# Target number of unrelated vectors per filter. Caps shrink as the table grows to maintain it.
VECTORS_PER_FILTER = 128
VECTORS_PER_BLOCK = 512

# Maximum number of blocks whose signatures are compared at once, which uses about 20 MB.
MAX_PREFILTER_BLOCKS = 4

# Safety margin on the cosine cutoff for core membership, to absorb floating-point error.
CORE_MARGIN = 1e-9

# Fraction of the false negative budget (1 - recall) allocated to the signature prefilter.
SIGNATURE_MISS_RATE = 0.02

DIGEST_FIELD_DDL = "digest struct<high:long, low:long>"
FILTER_KEY = ("dimension", "filter")
CORE_KEY = ("dimension", "core")


def _to_scaled_matrix(vectors: Sequence) -> np.ndarray:
    """Convert vectors to doubles, scaled by powers of two so that their squares cannot overflow."""
    matrix = np.array(vectors, float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: Sequence) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_filters(
    filters: CapFilters, precision: str, books: dict, chunk: Chunk
) -> Iterator[tuple]:
    rows_by_dimension = defaultdict(list)
    for row in chunk:
        rows_by_dimension[len(row[-1])].append(row)
    for dimension, rows in rows_by_dimension.items():
        if dimension not in books:
            books.clear()
            hyperplanes = sign_bits.generate_hyperplanes(dimension, filters.seed)
            books[dimension] = filters.codebooks(dimension), hyperplanes
        codebooks, hyperplanes = books[dimension]
        vectors = np.array([row[-1] for row in rows], precision)
        unit_vectors = _normalize_vectors(vectors)
        signatures = sign_bits.build_signatures(
            [row[0]["high"] for row in rows], unit_vectors, hyperplanes
        )
        passed_filters = filters.passed(unit_vectors, codebooks)
        for row, vector, signature, filter_ids in zip(
            rows, vectors, signatures, passed_filters
        ):
            packed_filters = filter_ids.astype("<i8").tobytes()
            yield *row[
                :-1
            ], dimension, vector.tobytes(), signature.tobytes(), filter_ids, packed_filters


def _prefilter_candidates(tolerance: int, chunk: Chunk) -> Iterator[tuple]:
    for _, filter_id, signatures in chunk:
        yield from (
            (key, filter_id)
            for key in sign_bits.find_candidate_keys(signatures, tolerance)
        )


def _explode_filters(decoded: DataFrame, filters: str, *carried: str) -> DataFrame:
    return decoded.select(*carried, "dimension", explode(filters).alias("filter"))


def _find_oversized_filters(members: DataFrame, max_size: int) -> DataFrame:
    return materialize(
        members.groupBy(*FILTER_KEY).count().where(col("count") > max_size),
        "large-filters",
    )


def _find_candidate_vectors(decoded: DataFrame, tolerance: int) -> DataFrame:
    """Return vectors that may have a match, with the filters to compare them in as ``wanted``.

    If a filter is too large to prefilter in one task, all of its members are candidates.
    """
    keyed = decoded.withColumn("key", col("digest.high"))
    members = _explode_filters(keyed, "filters", "key", "card")
    members = look_up(
        members,
        _find_oversized_filters(members, MAX_PREFILTER_BLOCKS * VECTORS_PER_BLOCK),
        FILTER_KEY,
    )
    small_filters = (
        members.where(col("count").isNull()).groupBy(*FILTER_KEY).agg(listagg("card"))
    )
    prefiltered = map_chunks(
        small_filters,
        partial(_prefilter_candidates, tolerance),
        "key long, filter long",
    )
    oversized_members = members.where(col("count").isNotNull()).select("key", "filter")
    candidates = (
        union_by_name([prefiltered, oversized_members])
        .groupBy("key")
        .agg(collect_set("filter").alias("wanted"))
    )
    return look_up(
        keyed.drop("card"), materialize(candidates, "wanted"), ["key"], "inner"
    ).drop("key")


def _shares_earlier_filter(earlier_filters: Sequence[bytes]) -> np.ndarray:
    """Return a boolean matrix marking the pairs of vectors that share an earlier filter."""
    row_indices = np.repeat(
        np.arange(len(earlier_filters)),
        [len(packed) // 8 for packed in earlier_filters],
    )
    filter_ids = np.frombuffer(b"".join(earlier_filters), "<i8")
    _, filter_indices, counts = np.unique(
        filter_ids, return_inverse=True, return_counts=True
    )
    is_shared = counts[filter_indices] > 1
    incidence = np.zeros((len(earlier_filters), np.count_nonzero(counts > 1)), "f4")
    incidence[
        row_indices[is_shared], (np.cumsum(counts > 1) - 1)[filter_indices[is_shared]]
    ] = 1
    return incidence @ incidence.T > 0


def _compare_tile(threshold: float, precision: str, rows: Chunk) -> Iterator[tuple]:
    _, _, low, high, blocks, digests, nodes, copies, cores, vectors, earlier_filters = (
        zip(*rows)
    )
    matrix = _to_scaled_matrix(
        np.frombuffer(b"".join(vectors), precision).reshape(len(rows), -1)
    )
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    left, right = (
        np.flatnonzero(np.array(blocks) == block[0]) for block in (low, high)
    )
    cosines = (
        matrix[left]
        @ matrix[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    )
    adjacency = np.zeros((len(rows), len(rows)), bool)
    adjacency[np.ix_(left, right)] = cosines >= threshold
    adjacency |= adjacency.T
    # Give each vector without a core a unique core id, so the mask also clears the diagonal.
    cores = np.array([-1 - i if core is None else core for i, core in enumerate(cores)])
    adjacency &= cores[:, None] != cores

    members = np.flatnonzero(adjacency.any(axis=1))
    new_links = adjacency[np.ix_(members, members)] & ~_shares_earlier_filter(
        [earlier_filters[i] for i in members]
    )
    roots = members[label_components(len(members), *np.nonzero(np.triu(new_links)))]
    link_counts = new_links @ np.array(copies)[members]
    for member, root, count in zip(members, roots, link_counts.tolist()):
        if count:
            yield digests[member], nodes[member], nodes[root], count


def _normalize_row(
    precision: str, digest: dict, dimension: int, core: int, vector: bytes
) -> tuple:
    return (
        digest,
        dimension,
        core,
        _normalize_vectors([np.frombuffer(vector, precision)])[0],
    )


def _sum_unit_vectors(chunk: Chunk) -> Iterator[tuple]:
    for core_key, rows in groupby(chunk, lambda row: row[:-1]):
        yield *core_key, np.sum([row[-1] for row in rows], axis=0)


def _find_cores(
    decoded: DataFrame, crowded: DataFrame, threshold: float, precision: str
) -> DataFrame:
    """Return the ``core`` of each ``digest`` near the centroid of its largest oversized filter."""
    members = _explode_filters(decoded, "wanted", "digest")
    assignments = look_up(members, crowded, FILTER_KEY, "inner").groupBy("digest")
    assignments = assignments.agg(
        F.max(struct("count", "filter"))["filter"].alias("core")
    )
    unit_vectors = map_rows(
        assignments.join(decoded, "digest").select("digest", *CORE_KEY, "vector"),
        partial(_normalize_row, precision),
        f"{DIGEST_FIELD_DDL}, dimension int, core long, unit array<double>",
    )
    unit_vectors = materialize(unit_vectors, "crowd-members")
    sorted_by_core = unit_vectors.select(*CORE_KEY, "unit").sortWithinPartitions(
        *CORE_KEY
    )
    centroids = (
        map_chunks(
            sorted_by_core,
            _sum_unit_vectors,
            "dimension int, core long, total array<double>",
        )
        .select(*CORE_KEY, posexplode("total").alias("axis", "value"))
        .groupBy(*CORE_KEY, "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy(*CORE_KEY)
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    half_angle_cosine = math.sqrt((1 + threshold) / 2) + CORE_MARGIN
    in_core = dot("unit", "centre") > half_angle_cosine * sqrt(dot("centre", "centre"))
    core_members = look_up(
        unit_vectors, materialize(centroids, "centres"), CORE_KEY
    ).where(in_core)
    return core_members.select("digest", "core")


def _block_counts(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """Return each oversized filter's ``main`` core and ``inside``/``outside`` block counts."""
    core_size = when(col("core").isNotNull(), col("count")).otherwise(0)
    grouped = look_up(
        members.select(*FILTER_KEY, "core"), crowded, FILTER_KEY, "left_semi"
    ).groupBy(*FILTER_KEY, "core")
    return (
        grouped.count()
        .groupBy(*FILTER_KEY)
        .agg(
            max_by("core", core_size).alias("main"),
            ceil(F.max(core_size) / VECTORS_PER_BLOCK).alias("inside"),
            ceil((F.sum("count") - F.max(core_size)) / VECTORS_PER_BLOCK).alias(
                "outside"
            ),
        )
    )


def _tiles(decoded: DataFrame, crowded: DataFrame) -> DataFrame:
    """Assign each vector to comparison tiles within its candidate filters.

    Oversized filters are split into blocks, with one tile per pair of blocks. The blocks of a
    filter's main core are numbered last and are not paired with each other.
    """
    members = decoded.select("*", posexplode("filters").alias("turn", "filter"))
    members = members.where(array_contains("wanted", col("filter")))
    members = members.withColumn(
        "earlier", substring("packed_filters", 1, 8 * col("turn"))
    )
    block_counts = materialize(_block_counts(members, crowded), "block-counts")
    payload_cols = ["digest", "node", "copies", "core", "vector", "earlier"]
    in_main_core = col("core") == col("main")
    digest_hash = xxhash64("digest")
    num_outside = col("outside")
    block = when(in_main_core, num_outside + pmod(digest_hash, "inside")).otherwise(
        pmod(digest_hash, num_outside)
    )
    num_tiles = when(in_main_core, num_outside).otherwise(num_outside + col("inside"))
    replicated = (
        look_up(members.select(*FILTER_KEY, *payload_cols), block_counts, FILTER_KEY)
        .fillna({"inside": 0, "outside": 1})
        .withColumn("block", block)
        .withColumn(
            "partner", explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))
        )
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return replicated.select(
        *FILTER_KEY, low.alias("low"), high.alias("high"), "block", *payload_cols
    )


def _links_within_cores(decoded: DataFrame) -> DataFrame:
    members = decoded.where("core is not null").select(
        "digest", "node", "copies", *CORE_KEY
    )
    cores = members.groupBy(*CORE_KEY).agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    joined = look_up(members, materialize(cores, "cores"), CORE_KEY)
    return joined.selectExpr("digest", "node as one", "other", "rows - copies as links")


def _build_similarity_edges(
    decoded: DataFrame, threshold: float, tolerance: int, precision: str
) -> DataFrame:
    """Return spanning edges ``(one, other)`` with ``links`` counts to be summed per ``digest``."""
    decoded = materialize(_find_candidate_vectors(decoded, tolerance), "screened")
    oversized_filters = _find_oversized_filters(
        _explode_filters(decoded, "wanted"), VECTORS_PER_BLOCK
    )
    if oversized_filters.isEmpty():
        decoded = decoded.withColumn("core", lit(None).cast("long"))
        core_edges = []
    else:
        cores = _find_cores(decoded, oversized_filters, threshold, precision)
        decoded = materialize(decoded.join(cores, "digest", "left"), "decoded")
        core_edges = [_links_within_cores(decoded)]
    tile_edges = map_groups(
        _tiles(decoded, oversized_filters),
        [*FILTER_KEY, "low", "high"],
        partial(_compare_tile, threshold, precision),
        f"{DIGEST_FIELD_DDL}, one long, other long, links long",
    )
    return union_by_name([tile_edges, *core_edges])


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``node``, ``vector`` and a ``digest`` that is null for rows that cannot be linked."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    hash_parts = [xxhash64(lit(part), vector).alias(part) for part in ("high", "low")]
    return embeddings.select(
        when(is_valid, struct(*hash_parts)).alias("digest"),
        col("vec_id").cast("long").alias("node"),
        vector.alias("vector"),
    )


def find_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether that is the row's own id).
    Similarity is computed in double precision, with no false positives. A pair at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different lengths. A row with a null id has no links, is kept and has a null
    component. Rows with the same id count separately in ``n_links``, but form a single node in the
    graph.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    precision = (
        "<f4"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "<f8"
    )
    hashed = _with_digests(embeddings)

    with workspace(embeddings.sparkSession) as persist_result:
        cap_fraction = VECTORS_PER_FILTER / max(embeddings.count(), 1)
        prefilter_miss_rate = SIGNATURE_MISS_RATE * (1 - recall)
        filters = design_filters(
            cap_fraction, threshold, recall + prefilter_miss_rate, seed
        )
        tolerance = sign_bits.compute_hamming_threshold(threshold, prefilter_miss_rate)
        deduplicated = (
            hashed.where("digest is not null")
            .groupBy("digest")
            .agg(F.min("node"), F.count("*"), first("vector"))
        )
        decoded = map_chunks(
            deduplicated,
            partial(_assign_filters, filters, precision, {}),
            f"{DIGEST_FIELD_DDL}, node long, copies long, dimension int, vector binary, card binary, "
            "filters array<long>, packed_filters binary",
        )
        decoded = materialize(decoded, "decoded")
        similarity_edges = materialize(
            _build_similarity_edges(decoded, threshold, tolerance, precision),
            "vector-links",
        )
        exact_duplicates = decoded.where("copies > 1").selectExpr(
            "digest", "node as original", "copies - 1 as links"
        )
        link_counts = union_by_name([similarity_edges, exact_duplicates]).groupBy(
            "digest"
        )
        link_counts = link_counts.agg(
            F.sum("links").alias("n_links"), F.min("original").alias("other")
        )
        nodes = look_up(
            hashed.drop("vector"), materialize(link_counts, "link-counts"), ["digest"]
        )
        nodes = materialize(nodes.drop("digest"), "counted")

        edges = union_by_name(
            [similarity_edges, nodes.withColumnRenamed("node", "one")]
        ).select("one", "other")
        components = find_min_id_components(edges.where("one != other"))
        component_id = coalesce("component_id", "node")
        result = look_up(nodes, components, ["node"]).select(
            col("node").alias("vec_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("node")).alias("kept"),
        )
        return persist_result(result, "similar-vectors")

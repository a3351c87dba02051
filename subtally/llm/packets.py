"""Shuffle one entry per word of a corpus without the overhead of one Spark row per entry.

An entry is a short hash (stored in ``marks``) and an address: its document's ``DOC_KEY`` and a
position. Entries are batched into packets by bucket and kind, and matched positions are returned
as sparse bitmaps. Addresses are stored as an array with a row per field and a column per entry.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list, expr, flatten, when

from subtally.llm.documents import DOC_KEY

PACKET_SCHEMA = "bucket int, kind int, marks binary, addresses binary"
ADDRESS_COLUMNS = (*DOC_KEY, "position")
BITS_PER_CELL = 64

Packet = tuple[int, np.ndarray, np.ndarray]


def encode_packets(
    kind: int, buckets: np.ndarray, hashes: np.ndarray, addresses: np.ndarray
) -> Iterator[tuple]:
    """Yield one packet per bucket.

    Adjacent addresses are similar, so they are delta-encoded before compression.
    """
    if not len(buckets):
        return
    buckets = buckets.astype(np.min_scalar_type(buckets.max()))
    order = np.argsort(buckets, kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        deltas = np.diff(addresses[:, indices], prepend=0).astype("<i8", order="C")
        zigzag = (deltas << 1) ^ (deltas >> 63)
        byte_planes = (
            zigzag.view(np.uint8)
            .reshape(len(ADDRESS_COLUMNS), -1, 8)
            .transpose(0, 2, 1)
        )
        compressed = compressor.compress(byte_planes.tobytes())
        yield int(buckets[indices[0]]), kind, hashes[indices].tobytes(), compressed


def _decode_packets(
    batches: Iterable[pa.RecordBatch], hash_dtype: np.dtype
) -> Iterator[Packet]:
    for batch in batches:
        for _, kind, hashes, compressed in zip(*batch.columns):
            byte_planes = np.frombuffer(
                zstandard.decompress(compressed.as_py()), np.uint8
            )
            zigzag = (
                byte_planes.reshape(len(ADDRESS_COLUMNS), 8, -1)
                .transpose(0, 2, 1)
                .copy()
                .view("<u8")
            )
            deltas = (zigzag >> np.uint64(1)).view("<i8") ^ -(
                zigzag & np.uint64(1)
            ).view("<i8")
            yield kind.as_py(), np.frombuffer(hashes.as_py(), hash_dtype), deltas[
                :, :, 0
            ].cumsum(axis=1)


def shuffle_and_match(
    packets: DataFrame,
    bucket_count: int,
    hash_dtype: np.dtype,
    match_fn: Callable[[Iterator[Packet]], Iterator[np.ndarray]],
    fields: Sequence[str] = ADDRESS_COLUMNS,
) -> DataFrame:
    """Partition packets by bucket, sort them by kind and apply ``match_fn`` to each partition.

    ``match_fn`` yields arrays of ``fields``. Their positions are aggregated into a ``bits`` mask
    for each ``cell``.
    """

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in match_fn(_decode_packets(batches, hash_dtype)):
            yield pa.record_batch(dict(zip(fields, arrays)))

    partitioned = packets.repartitionById(bucket_count, "bucket").sortWithinPartitions(
        "kind"
    )
    matches = partitioned.mapInArrow(
        match_partition, ", ".join(f"{name} long" for name in fields)
    )
    group_columns = [name for name in fields if name != "position"]
    cells = matches.groupBy(
        *group_columns, expr(f"position div {BITS_PER_CELL}").alias("cell")
    )
    return cells.agg(
        expr(f"bit_or(shiftleft(1L, int(position % {BITS_PER_CELL})))").alias("bits")
    )


def collect_bitmap() -> Column:
    """Aggregate cells into a ``bitmap`` array of alternating cell indices and bit masks."""
    cell = when(col("cell").isNotNull(), array("cell", "bits"))
    return flatten(collect_list(cell)).alias("bitmap")


def decode_bitmap(bitmap: list[int] | None) -> np.ndarray:
    """Return the positions of the set bits in a bitmap, in no particular order."""
    cells = np.array(bitmap or [], "<i8").reshape(-1, 2)
    bits = np.unpackbits(cells[:, 1:].copy().view(np.uint8), axis=1, bitorder="little")
    row_indices, bit_offsets = np.nonzero(bits)
    return cells[row_indices, 0] * BITS_PER_CELL + bit_offsets

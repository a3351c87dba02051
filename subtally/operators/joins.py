"""Join helpers that minimize shuffled data and handle skewed keys."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from subtally.operators.skew import hot_keys

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Maximum number of keys to push down to the scan, which can then skip pages without a match.
MAX_PUSHDOWN_KEYS = 200

# Maximum Bloom filter size in 64-bit words, so it can always be broadcast. With ten million keys,
# the false positive rate is about 6%; false positives add work but never change a result.
MAX_FILTER_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def _bloom_filter_position(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index and the mask of its four bits in that word."""
    one = lit(1).cast("long")
    positions = [
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (40, 46, 52, 58)
    ]
    bits = [call_function("shiftleft", one, position) for position in positions]
    return pmod(key_hash, MAX_FILTER_WORDS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    index, mask = _bloom_filter_position(col("key_hash"))
    words = hashes.groupBy(index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    bloom_filter = broadcast(words)
    index, mask = _bloom_filter_position(xxhash64(*keys))
    might_match = (col("filter_word") == index) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_match, "semi"), rows.join(
        bloom_filter, might_match, "anti"
    )


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys_df`` and definite non-matches.

    Uses a Bloom filter, so neither part is shuffled and joining the first shuffles little more than
    its true matches. Matching is null-safe. Key columns must have the same types in both inputs.
    """
    keys = keys_df.columns
    return _split_by_bloom_filter(
        rows, keys, keys_df.select(xxhash64(*keys).alias("key_hash"))
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is definitely unique.

    Only key hashes are shuffled. Matching is null-safe.
    """
    counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).count()
    return _split_by_bloom_filter(rows, keys, counts.where("count > 1"))


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join ``rows`` to ``keys_df`` with null-safe equality, shuffling only possible matches."""
    candidates, unmatched = split_by_keys(rows, keys_df)
    return unmatched.unionByName(
        null_safe_join(candidates, keys_df, keys_df.columns, "left_anti")
    )


def prefilter_by_sort_key(
    rows: DataFrame, keys_df: DataFrame, sort_key: str
) -> DataFrame:
    """Prefilter a table to the ``sort_key`` values in ``keys_df``, without shuffling it.

    Small key sets are pushed down to the scan. False positives may remain, so a join must follow.
    """
    values = [
        value for (value,) in keys_df.select(sort_key).take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) > MAX_PUSHDOWN_KEYS:
        return split_by_keys(rows, keys_df.select(sort_key))[0]
    non_null_values = [value for value in values if value is not None]
    return rows.where(col(sort_key).isin(non_null_values) | col(sort_key).isNull())


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a large stored table to ``keys_df`` with null-safe equality.

    The last column of ``keys_df`` should be the string column the table's files are sorted by.
    """
    rows = prefilter_by_sort_key(rows, keys_df, keys_df.columns[-1])
    return null_safe_join(rows, keys_df, keys_df.columns, "left_semi")


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join a large DataFrame to a table with few rows per key, salting hot keys.

    A hot key's rows are spread over several salts and its table rows are replicated for each. AQE
    cannot handle this skew when the table is an aggregate over the join key, as it usually is here.
    Null keys never match, but are salted like any other. Pass precomputed :func:`hot_keys` as
    ``hot`` if that is cheaper than deriving them from ``rows``.
    """
    keys = list(keys)
    hot = broadcast(hot_keys(rows, keys) if hot is None else hot)
    num_salts = coalesce("parts", lit(1))
    hashable_columns = [
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    ]
    # Hashing the partition ID also spreads exact duplicates; unlike rand(), it is stable on retry.
    salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_rows = (
        null_safe_join(rows, hot, keys, "left").withColumn("salt", salt).drop("parts")
    )
    salted_table = (
        table.join(hot, keys, "left").withColumn("salt", all_salts).drop("parts")
    )
    return salted_rows.join(salted_table, [*keys, "salt"], how).drop("salt")


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a lookup table if its measured size allows; otherwise use a salted join."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), list(keys), how)
    return join_salted(rows, table, keys, how)

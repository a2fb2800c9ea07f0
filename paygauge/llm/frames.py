"""DataFrame helpers shared by the corpus operators. They use only built-in expressions and joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygauge.cluster import new_scratch_path

# Ids may be null or duplicated, so results identify a document by a composite key of its id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

MAX_BROADCAST_BYTES = 8 << 20
_BYTES_PER_FIELD = 16
_SALTS_PER_PARTITION = 4
_BLOOM_FILTER_WORDS = 1 << 18
_BLOOM_BITS_PER_KEY = 3


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key and sanitized text of each document. Other columns are dropped to avoid name collisions."""
    return docs.select(*document_key(), sanitize_text().alias("text"))


def join_key(*key: Column | str) -> Column:
    """Concatenate a document key into a null-safe join key. A struct key would be cast and lose its partitioning."""
    return F.concat_ws(" ", *(key or DOCUMENT_KEY)).alias("key")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct, with its join ``key`` and a ``tie`` column to break ties within a key."""
    wrapped_df = docs.select(join_key(*document_key()), F.struct("*").alias("row"))
    return wrapped_df.withColumn(
        "tie", F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )


def filter_documents(docs: DataFrame, flags_df: DataFrame, kept: str) -> DataFrame:
    """Return one full row of ``docs`` for each document key flagged by the boolean column ``kept``.

    ``flags_df`` has one row per row of ``docs``. Only dropped or duplicate keys are joined, and they are broadcast
    if small enough. Otherwise a Bloom filter limits the shuffle to documents that may match, and a shuffle hash join
    avoids sorting, which would rehash both texts on every key comparison.
    """
    key_stats_df = flags_df.groupBy(join_key()).agg(
        F.bool_or(kept).alias("stays"), F.count("*").alias("rows")
    )
    affected_keys_df = stored(
        key_stats_df.filter("rows > 1 OR NOT stays").drop("rows"), "exceptions"
    )
    wrapped_df = wrap_documents(docs)
    duplicate_keys_df = affected_keys_df.filter("stays")
    result_dfs = []
    if _estimate_size_bytes(affected_keys_df) > MAX_BROADCAST_BYTES:
        wrapped_df, unmatched_df = _split_by_bloom_filter(wrapped_df, affected_keys_df)
        result_dfs.append(unmatched_df)
    result_dfs.append(
        wrapped_df.join(_with_join_hint(affected_keys_df), "key", "left_anti")
    )
    if not duplicate_keys_df.isEmpty():
        duplicates_df = wrapped_df.join(
            _with_join_hint(duplicate_keys_df), "key", "left_semi"
        )
        result_dfs.append(
            duplicates_df.groupBy("key").agg(F.min_by("row", "tie").alias("row"))
        )
    return reduce(DataFrame.union, (df.select("row.*") for df in result_dfs))


def stored(rows: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage, where they survive executor loss, and read them back.

    Unlike a checkpoint, a table gives the optimizer its true size, so estimation errors do not compound in a loop.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table that has one row per key and was materialized by ``stored``.

    The table is broadcast if its measured size is small enough. Otherwise ``rows`` are salted by a hash of
    ``salt_cols``, and each lookup row is replicated only for the salts that occur with its key.
    """
    if _estimate_size_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(join_keys), how)
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts))
    )
    replicated_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(table, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, using a fixed-size Bloom filter of ``keys_df``."""
    word_index = F.pmod(F.xxhash64("key"), F.lit(_BLOOM_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, key) & 63)"
            for seed in range(_BLOOM_BITS_PER_KEY)
        )
    )
    bloom_df = stored(
        keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(bitmask).alias("marks")),
        "key-filter",
    )
    joined_df = rows.withColumns({"word": word_index, "bits": bitmask}).join(
        F.broadcast(bloom_df), "word", "left"
    )
    might_match = F.expr("(marks & bits) <=> bits")
    return joined_df.filter(might_match).select(rows.columns), joined_df.filter(
        ~might_match
    ).select(rows.columns)


def _with_join_hint(table: DataFrame) -> DataFrame:
    return table.hint(
        "broadcast"
        if _estimate_size_bytes(table) <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        table.agg(
            F.sum(sum(lengths, F.lit(_BYTES_PER_FIELD * len(table.columns))))
        ).first()[0]
        or 0
    )


def bounded_sample(rows: DataFrame, total: int, limit: int, *key: str) -> DataFrame:
    """Deterministically sample at most ``limit`` of the ``total`` rows, selected and ordered by a hash of ``key``."""
    bucket = F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(max(total, 1)))
    return rows.filter(bucket < limit).orderBy(bucket, *key).limit(limit)

"""Exact deduplication using block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into blocks, which are sorted to assign equal blocks the same integer id (the ``name`` column). Adjacent
ids are then paired and assigned new ids in the same way, level by level, until each document has a single id. Ids come
from comparing the actual bytes, so two documents end up with the same id if and only if their texts are equal.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.llm.batches import Batches, map_batches
from paygauge.llm.frames import (
    DOCUMENT_KEY,
    filter_documents,
    select_keyed_texts,
    skew_safe_join,
    stored,
)
from paygauge.sources.tables import create_local_dataframe

BLOCK_BYTES = 1024
# Each level's most frequent values are broadcast. Any other value makes up less than 1 / MAX_FREQUENT_VALUES of the rows.
MAX_FREQUENT_VALUES = 4096

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_DOCUMENT_COLUMNS = (*DOCUMENT_KEY, "n_chars", "digest")
_CONTENT_ID_COLUMNS = ("level", "name")
_ID_BITS_PER_PARTITION = 40
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 4


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per row of ``docs``, with its ``doc_id`` and ``text_hash``, the ``keep_id`` of the retained row,
    ``group_size``, ``kept`` and the ``text_sha256`` of the text without whitespace. The row with the most code points is
    retained, with ties broken by smallest id (nulls last). Null text is treated as empty. Rows with the same id and
    text are all counted and returned, but at most one is kept. Other columns are ignored, texts are compared in full
    regardless of length, and empty input produces empty output.
    """
    content_ids = _compute_content_ids(docs, block_bytes)
    rank_key = F.struct(
        (-F.col("n_chars")).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        "text_hash",
    )
    groups = content_ids.groupBy(*_CONTENT_ID_COLUMNS).agg(
        F.min(rank_key).alias("keeper"), F.sum("repeats").alias("members")
    )
    duplicate_groups = stored(groups.filter("members > 1"), "copies")
    canonical = F.coalesce("keeper", rank_key)
    return (
        skew_safe_join(
            content_ids, duplicate_groups, _CONTENT_ID_COLUMNS, DOCUMENT_KEY, "left"
        )
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            *DOCUMENT_KEY,
            canonical["doc_id"].alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            ((canonical == rank_key) & (F.col("repeat") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_documents(docs, find_exact_duplicates(docs), "kept")


def _compute_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct document with its content id: the ``level`` and ``name`` at which it reduced to one value."""
    values = _blocks(docs, block_bytes)
    sample = _blocks(docs.sample(_SAMPLE_FRACTION, 0), block_bytes)
    completed = []
    for level in count():
        value_ids = _assign_value_ids(values, _find_frequent_values(sample))
        completed.append(
            value_ids.filter("last = 0").select(
                *_DOCUMENT_COLUMNS, F.lit(level).alias("level"), "name", "repeats"
            )
        )
        if value_ids.filter("last > 0").isEmpty():
            break
        values = stored(_pairs(value_ids.filter("last > 0")), "pairs")
        sample = values.sample(_SAMPLE_FRACTION, 0)
    rows = reduce(DataFrame.union, completed)
    return stored(
        rows.groupBy(*_DOCUMENT_COLUMNS, *_CONTENT_ID_COLUMNS).agg(
            F.sum("repeats").alias("repeats")
        ),
        "identities",
    )


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks with their ``position`` and the ``last`` position. Empty text yields one empty block."""
    # Unlike a regular expression, replace works on the bytes without decoding them.
    content = reduce(F.replace, map(F.lit, _WHITE_SPACE), F.col("text")).cast("binary")
    texts = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, F.length("text").alias("n_chars"), content.alias("content")
    )
    with_metadata = texts.withColumns(
        {
            "digest": F.unhex(F.sha2("content", 256)),
            "last": F.expr(f"int(greatest(length(content) - 1, 0) DIV {block_bytes})"),
            "repeats": F.lit(1).cast("bigint"),
        }
    )
    # Spark copies a binary column on every read, but does not copy a lambda argument.
    split_expr = f"transform(sequence(0, last), i -> substring(bytes, i * {block_bytes} + 1, {block_bytes}))"
    blocks = F.expr(f"transform(array(content), bytes -> {split_expr})[0]")
    return with_metadata.select(
        *_DOCUMENT_COLUMNS,
        "last",
        "repeats",
        F.posexplode(blocks).alias("position", "value"),
    )


def _pairs(value_ids: DataFrame) -> DataFrame:
    """Build the next level's values by pairing adjacent ids. An unpaired last id becomes a value on its own."""
    is_left = F.col("position") % 2 == 0
    parent_positions = [
        F.shiftright(column, 1).alias(column) for column in ("last", "position")
    ]
    left, right = (
        F.max(F.when(side, F.col("name"))).cast("string")
        for side in (is_left, ~is_left)
    )
    return value_ids.groupBy(*_DOCUMENT_COLUMNS, *parent_positions).agg(
        F.sum(F.when(is_left, F.col("repeats"))).alias("repeats"),
        F.concat_ws(" ", left, right).cast("binary").alias("value"),
    )


def _find_frequent_values(sample: DataFrame) -> list[bytes]:
    """Return the sample's most frequent values, sorted. They only affect partitioning, never whether ids are equal."""
    counts = sample.groupBy("value").count().filter(F.col("count") >= _MIN_SAMPLE_COUNT)
    return sorted(
        counts.orderBy(F.desc("count"), "value")
        .limit(MAX_FREQUENT_VALUES)
        .toArrow()["value"]
        .to_pylist()
    )


def _assign_value_ids(values: DataFrame, frequent_values: list[bytes]) -> DataFrame:
    """Hash-partition the values, sort within partitions and assign an id to each run of equal values.

    The ``frequent_values`` get ids from their list index, so their rows can be salted across partitions to avoid skew.
    The list is broadcast because, as literals, it would add megabytes to every query plan and task.
    """
    lookup_rows = ((value, ~index) for index, value in enumerate(frequent_values))
    lookup = create_local_dataframe(
        values.sparkSession, lookup_rows, "value BINARY, name BIGINT"
    )
    salt = F.when(
        F.isnotnull("name"),
        F.xxhash64(*DOCUMENT_KEY, "position", F.spark_partition_id()),
    )
    joined = values.join(F.broadcast(lookup), "value", "left")
    partitioned = joined.withColumn("order", F.xxhash64("value")).repartition(
        "order", salt
    )
    sorted_values = partitioned.sortWithinPartitions("order", "value").drop("order")
    return stored(
        map_batches(
            sorted_values,
            _assign_run_ids,
            sorted_values.drop("value").schema.toNullable(),
        ),
        "names",
    )


def _assign_run_ids(batches: Batches) -> Batches:
    last_id = TaskContext.get().partitionId() << _ID_BITS_PER_PARTITION
    last_value = None
    for batch in batches:
        values = batch["value"]
        is_run_start = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_ids = last_id + np.cumsum(
            np.append(values[0].as_py() != last_value, is_run_start)
        )
        last_id = run_ids[-1]
        last_value = values[-1].as_py()
        yield batch.drop_columns(["value", "name"]).append_column(
            "name", pc.coalesce(batch["name"], run_ids)
        )

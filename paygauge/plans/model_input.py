"""Load prepared splits as input for training and evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge.cluster import get_checkpoint_dir, spread
from paygauge.models.tokenizer import Tokenizer
from paygauge.models.tokenizer_file import TOKENIZER_FILE, FileTokenizer
from paygauge.operators.columns import serialize_row
from paygauge.operators.examples import build_examples
from paygauge.operators.validation import cast_fields
from paygauge.plans.stages import run_stage
from paygauge.settings import DataSettings, digest
from paygauge.sources.csv_files import find_split_paths, read_csv_as_text
from paygauge.sources.files import Location, create_overwrite_writer
from paygauge.sources.tables import Tables, materialize_to_parquet

_DUPLICATES_PER_TASK = 100_000


def assign_row_ids(df: DataFrame, version: object, output_dir: Location) -> DataFrame:
    """Add ``row_id`` to the rows of CSV splits: a hash of the row and its index among its duplicates.

    Training shards and shuffles by this ID, so it is independent of file layout and partitioning. The result is
    materialized and reused until ``version`` changes.
    """
    parallelism = output_dir.spark.sparkContext.defaultParallelism
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    chunks_df = counts_df.withColumn(
        "first", F.expr(f"explode(sequence(0, copies - 1, {_DUPLICATES_PER_TASK}))")
    )
    rebalanced_df = chunks_df.filter("first = 0").union(
        chunks_df.filter("first > 0").repartition(parallelism, "first")
    )
    duplicate_index = F.expr(
        f"explode(sequence(first, least(first + {_DUPLICATES_PER_TASK}, copies) - 1))"
    )
    row_id = F.xxhash64(serialize_row(df), "copy").alias("row_id")
    with_ids = rebalanced_df.withColumn("copy", duplicate_index).select(
        row_id, *df.columns
    )
    run_stage(
        output_dir,
        version,
        lambda: create_overwrite_writer(with_ids, output_dir.path).save(
            format="parquet"
        ),
    )
    return spread(
        output_dir.spark.read.schema(with_ids.schema).parquet(output_dir.path), "row_id"
    )


def read_prepared_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``split_rows`` table with any stored embeddings, or the three CSV splits if it does not exist.

    The splits may come from another tool: columns are resolved by name, and the ID columns are optional.
    """
    tables = Tables(spark, path)
    if tables.location("split_rows").exists():
        stored_df = spark.read.parquet(tables.location("split_rows").path)
        return (
            spread(stored_df, "row_id")
            if "embedding" in stored_df.columns
            else tables.read_spread("split_rows")
        )
    paths = find_split_paths(tables.folder)
    split_dfs = (
        cast_fields(
            read_csv_as_text(spark, split_path), ids=["id", "role_id"]
        ).withColumn("split", F.lit(name))
        for name, split_path in paths.items()
    )
    version = [Location(spark, split_path).version() for split_path in paths.values()]
    cache_dir = (
        Location(spark, get_checkpoint_dir(spark))
        / f"paygauge/numbered-{digest(version)}"
    )
    return assign_row_ids(reduce(DataFrame.union, split_dfs), version, cache_dir)


def write_examples(
    spark: SparkSession,
    splits_dir: str,
    tokenizer_path: str,
    output: str,
    settings: DataSettings = DataSettings(),
) -> DataFrame:
    """Run ``build_examples`` on the prepared splits and write the result partitioned by split.

    ``tokenizer_path`` is a tokenizer file, or a directory with a ``tokenizer.json`` or, as a fallback, a ``word_pieces`` table.
    """
    location = Location(spark, tokenizer_path)
    if location.is_folder() and not (location / TOKENIZER_FILE).exists():
        tokenizer = Tokenizer.from_table(
            Tables(spark, tokenizer_path).read("word_pieces")
        )
    else:
        tokenizer = FileTokenizer.load(location)
    examples = build_examples(
        read_prepared_rows(spark, splits_dir), tokenizer, settings
    )
    return materialize_to_parquet(examples, output, set="split")

"""Build packed training sequences from raw documents: language ID, exact and near deduplication, packing.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and read
back as the next stage's ``docs``. All stages except the last filter rows and preserve every input column,
regardless of its name. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from paygauge.cluster import build_session, scratch_space, spread
from paygauge.llm.exact_dedup import drop_exact_duplicates
from paygauge.llm.frames import stored
from paygauge.llm.language import LanguageProfiles, filter_by_language_share
from paygauge.llm.queries import pack_documents
from paygauge.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their letters in one language, dropping null and letterless texts.

    Language profiles are fitted on rows with a ``lang`` label and applied to all rows. If no row is labelled,
    every text containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    docs = spread(docs, "doc_id")
    return filter_by_language_share(docs, LanguageProfiles.fit(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last).

    Null text is treated as empty. Fully identical rows are also deduplicated.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates by clustering SimHash fingerprints of 3-word shingles within Hamming distance 3.

    Each cluster keeps the row with the smallest id (nulls last). Null and blank texts form a single cluster.
    Fully identical rows are also deduplicated.
    """
    return drop_near_duplicates(spread(docs, "doc_id"), shingle_words=3, max_distance=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, including rows with null text or a null or duplicate id.

    Returns one row per chunk with its position and token ids, which ``assemble_sequences`` turns into padded rows.
    Chunks of equal length are ordered deterministically, so the result does not depend on partitioning.
    """
    return pack_documents(spread(docs, "doc_id"), keep_ids=True)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

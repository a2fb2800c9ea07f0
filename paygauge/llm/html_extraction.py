"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Every page contributes to its host's wrapper. Pages are reduced to small wrappers without text, hashed into buckets
(the ``lane`` column) and merged by tree aggregation, so that no single task has to process an entire host.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.llm.articles import ArticleExtractor
from paygauge.llm.batches import Batches, map_batches, slice_batches
from paygauge.llm.frames import skew_safe_join, stored, sanitize_text
from paygauge.llm.html_tokens import parse_page
from paygauge.llm.wrappers import Node

WRAPPERS_PER_BUCKET = 128

_ROWS_PER_BATCH = 256
_WRAPPER_SCHEMA = "host STRING, lane BIGINT, wrapper STRING"


def extract_articles(
    pages: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with blocks in order and separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. ``wrappers_df`` may come from an
    earlier ``infer_wrappers`` call. A page with an unknown host falls back to a wrapper inferred from that page alone.
    If two regions are equally likely to be the article, the first is chosen. Null or empty HTML yields empty text,
    pages are never truncated by length or depth, and null or duplicate ids pass through. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    wrappers_df = infer_wrappers(pages) if wrappers_df is None else wrappers_df
    joined_df = skew_safe_join(
        _with_host(pages), wrappers_df, ["host"], ["page_id", "url", "html"], "left"
    ).drop("host")
    return map_batches(
        joined_df,
        _extract_text_batches,
        pages.selectExpr("page_id", "url", "'' AS text").schema,
    )


def infer_wrappers(
    pages: DataFrame, lane_wrappers: int = WRAPPERS_PER_BUCKET
) -> DataFrame:
    """Materialize one ``wrapper`` per ``host``, serialized for ``Node.loads`` and independent of input partitioning."""
    num_buckets = max(1, -(-pages.count() // lane_wrappers))
    bucket = F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(num_buckets)).alias(
        "lane"
    )
    wrappers_df = map_batches(
        _with_host(pages).filter("host != ''").select("host", bucket, "html"),
        _build_page_wrappers,
        _WRAPPER_SCHEMA,
    )
    while True:
        sorted_df = wrappers_df.repartition("host", "lane").sortWithinPartitions(
            "host", "lane", "wrapper"
        )
        wrappers_df = map_batches(sorted_df, _merge_wrappers_by_bucket, _WRAPPER_SCHEMA)
        if num_buckets == 1:
            return stored(wrappers_df.drop("lane"), "wrappers")
        num_buckets = -(-num_buckets // lane_wrappers)
        wrappers_df = wrappers_df.withColumn("lane", F.col("lane") % num_buckets)


def extract_page_text(html: str, wrapper: str | None) -> str:
    page = parse_page(html)
    return "\n\n".join(
        (_load_extractor(wrapper) if wrapper else ArticleExtractor(Node.of(page))).read(
            page
        )
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitize_text("url"), "://([^/?#]*)", 1))
    return pages.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("html")
    )


def _build_page_wrappers(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        wrappers = [
            Node.of(parse_page(html)).dumps() for html in batch["html"].to_pylist()
        ]
        yield batch.drop_columns("html").append_column("wrapper", pa.array(wrappers))


def _merge_wrappers_by_bucket(batches: Batches) -> Batches:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "wrapper")
    )
    buckets = groupby(rows, lambda row: (row["host"], row["lane"]))
    for merged_rows in batched(
        (_merge_bucket_wrappers(bucket_rows) for _, bucket_rows in buckets),
        _ROWS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_pylist(list(merged_rows))


def _merge_bucket_wrappers(rows: Iterator[dict]) -> dict:
    first_row, wrapper = next(rows), None
    for row in rows:
        wrapper = (wrapper or Node.loads(first_row["wrapper"])).absorb(
            Node.loads(row["wrapper"])
        )
    return first_row | {"wrapper": wrapper.dumps()} if wrapper else first_row


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        texts = [
            extract_page_text(html.as_py(), wrapper.as_py())
            for html, wrapper in zip(batch["html"], batch["wrapper"])
        ]
        yield batch.drop_columns(["html", "wrapper"]).append_column(
            "text", pa.array(texts)
        )


@lru_cache(maxsize=256)
def _load_extractor(wrapper: str) -> ArticleExtractor:
    return ArticleExtractor(Node.loads(wrapper))

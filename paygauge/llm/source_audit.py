"""Compare term distributions across the sources of each language, and find each source's most distinctive terms.

Every source, and every language as a whole, gets a smoothed distribution over the language's frequent terms. Shares
are fixed-point integers, so results are exact and reproducible on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygauge.llm.frames import skew_safe_join, stored, sanitize_text
from paygauge.llm.frequent_terms import count_frequent_terms

_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class AuditSettings:
    """Source audit settings. Given ``V`` frequent terms with ``N`` total occurrences, a term that occurs ``count``
    times has the share ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``.

    Each task compares two groups of about ``tile_sources`` sources over ``tile_terms`` terms. Tile sizes do not
    affect the results.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    tile_sources: int = 64
    tile_terms: int = 8192

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("every audit setting must be at least 1")

    def share(self, count: str, total: str) -> Column:
        """Return the smoothed share, or null if ``n_terms`` is 0. Uses decimals, as the product can overflow 64 bits."""
        numerator = f"CAST({count} + {self.smoothing} AS DECIMAL(19)) * CAST({self.scale} AS DECIMAL(18))"
        return F.expr(
            f"1 + ({numerator}) DIV nullif({total} + {self.smoothing} * n_terms, 0)"
        )


def audit_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Return rows of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each language and source.

    In ``pair`` rows, the items are the language's other sources, and the value is the L1 distance between the two
    sources' shares over all frequent terms. In ``term`` rows, the items are the source's ``top_terms`` most
    overrepresented terms, and the value is the source's share minus the language's. Ranks start at 1 in descending
    order of value, with ties broken by the item's UTF-8 byte order.

    A null text, language or source is treated as an empty string. Sources with no terms are still included, and all
    distances are 0 in a language with no frequent terms. Texts are never truncated, and duplicate rows count as
    separate documents. Other columns are ignored, and empty input returns no rows.
    """
    counts = count_frequent_terms(docs, settings.min_documents)
    totals = _compute_source_totals(docs, counts)
    shares = skew_safe_join(counts, totals, _GROUP_COLUMNS, ["term"]).withColumn(
        "share", settings.share("count", "total")
    )
    top_terms = _rank_items(_compute_term_excess(shares, settings), "term").filter(
        F.col("rank") <= settings.top_terms
    )
    return _rank_items(
        _compute_pairwise_distances(shares, totals, settings), "pair"
    ).union(top_terms)


def _compute_source_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each source's ``total`` term count, plus its language's ``lang_total``, ``n_terms`` and ``n_sources``."""
    zero_counts = docs.select(
        *(sanitize_text(name).alias(name) for name in _GROUP_COLUMNS),
        F.lit(0).alias("count"),
    )
    totals = (
        zero_counts.union(counts.drop("term"))
        .groupBy(_GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"))
    )
    lang_totals = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    vocab_sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    return stored(
        totals.join(lang_totals.join(vocab_sizes, "lang", "left").fillna(0), "lang"),
        "source-totals",
    )


def _compute_term_excess(shares: DataFrame, settings: AuditSettings) -> DataFrame:
    with_lang_counts = shares.withColumn(
        "lang_count", F.sum("count").over(Window.partitionBy("lang", "term"))
    )
    excess = F.col("share") - settings.share("lang_count", "lang_total")
    return with_lang_counts.select(
        *_GROUP_COLUMNS, F.expr("string(term) AS item"), excess.alias("value")
    ).filter("value > 0")


def _compute_pairwise_distances(
    shares: DataFrame, totals: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Compute L1 distances between sources, tiling the source-term matrix to avoid exploding terms into source pairs.

    Each tile gets one null-term row per source, holding that source's default share for missing terms.
    """
    num_bands = F.ceil(F.col("n_sources") / settings.tile_sources)
    num_panels = F.expr(f"n_terms DIV {settings.tile_terms} + 1")
    default_shares = totals.withColumn(
        "share", F.coalesce(settings.share("0", "total"), F.lit(0))
    )
    cells = shares.withColumn(
        "panel", F.pmod(F.xxhash64("term"), num_panels)
    ).unionByName(
        default_shares.withColumn(
            "panel", F.explode(F.sequence(F.lit(0), num_panels - 1))
        ),
        allowMissingColumns=True,
    )
    tiled = (
        cells.withColumn("band", F.pmod(F.xxhash64("source"), num_bands))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_bands - 1)))
        .withColumns(
            {"low": F.least("band", "other"), "high": F.greatest("band", "other")}
        )
        .select(
            "lang", "panel", "low", "high", "band", "n_terms", "source", "term", "share"
        )
    )
    schema = "lang STRING, source STRING, item STRING, value BIGINT"
    partial_distances = tiled.groupBy("lang", "panel", "low", "high").applyInArrow(
        _compare_tile, schema
    )
    return partial_distances.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compare_tile(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the distances. The first panel adds a baseline that assumes every term is
    missing from both sources, and each panel corrects it for the terms it contains."""
    lang, panel, low, high = key
    sources = cells.filter(pc.is_null(cells["term"]))
    term_rows = cells.filter(pc.is_valid(cells["term"]))
    names = sources["source"].combine_chunks()
    default_shares = sources["share"].to_numpy()
    bands = sources["band"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    matrix = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    matrix[
        pc.index_in(term_rows["source"], names).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["share"].to_numpy()

    left, right = np.nonzero(np.triu((bands[:, None] != bands) | (low == high), 1))
    baseline_weight = (
        0 if panel.as_py() else cells["n_terms"][0].as_py()
    ) - matrix.shape[1]
    distances = np.array(
        [np.abs(matrix[i] - matrix[j]).sum() for i, j in zip(left, right)], np.int64
    )
    return pa.table(
        {
            "lang": pa.repeat(lang, 2 * len(left)),
            "source": names.take(np.append(left, right)),
            "item": names.take(np.append(right, left)),
            "value": np.tile(
                distances
                + baseline_weight
                * np.abs(default_shares[left] - default_shares[right]),
                2,
            ),
        }
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )

"""Find terms with a high document frequency per language, using iceberg refinement of their byte prefixes.

A document that contains a term also contains all its prefixes, so a frequent term cannot have a rare prefix. Prefixes
are counted level by level, doubling in length and extending only those that were frequent. This prunes the long tail
of rare terms by their first few bytes. Texts are scanned once into partial counts, which every level then aggregates.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paygauge.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    flag_run_starts,
    slice_batches,
)
from paygauge.llm.frames import skew_safe_join, stored, sanitize_text
from paygauge.llm.words import count_words, split_words

FIRST_PREFIX_BYTES = 4

# Translation table that lowercases A-Z, keeps a-z and non-ASCII bytes, and maps all other bytes to a space delimiter.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_PREFIX_WIDTHS = FIRST_PREFIX_BYTES << np.arange(32)
_TERM_COUNTS_SCHEMA = "lang STRING, block BIGINT, term BINARY, leads ARRAY<INT>, sources ARRAY<STRING>, counts ARRAY<BIGINT>"


def count_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return a materialized table with the occurrence ``count`` of each frequent ``term`` per ``lang`` and ``source``.

    A term is a run of lowercased ASCII letters and non-ASCII characters. It is frequent in a language if at least
    ``min_documents`` of that language's rows contain it. A null text, language or source is treated as empty.
    """
    texts_df = docs.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    partial_counts_df = stored(
        map_batches(
            texts_df.sortWithinPartitions("lang"),
            _count_terms_by_block,
            _TERM_COUNTS_SCHEMA,
        ),
        "term-tallies",
    )
    frequent_df = skew_safe_join(
        partial_counts_df,
        _prune_by_prefix(partial_counts_df, min_documents),
        ["lang", "term"],
        ["block"],
        "left_semi",
    )
    source_counts_df = frequent_df.select(
        "lang",
        "term",
        F.inline(F.arrays_zip("sources", "counts")).alias("source", "count"),
    )
    return stored(
        source_counts_df.groupBy("lang", "source", "term").agg(
            F.sum("count").alias("count")
        ),
        "term-counts",
    )


def _prune_by_prefix(partial_counts_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the frequent terms per language. A frequent prefix shorter than its level's width is a complete term."""
    complete_term_dfs = []
    candidates_df = partial_counts_df
    for level in count():
        width = int(_PREFIX_WIDTHS[level])
        prefix = F.substring("term", 1, width).alias("prefix")
        is_full_width = F.length("prefix") == width
        prefix_counts_df = candidates_df.groupBy("lang", prefix).agg(
            F.sum(F.col("leads")[level]).alias("documents")
        )
        frequent_df = prefix_counts_df.filter(F.col("documents") >= min_documents).drop(
            "documents"
        )
        observation = Observation()
        prefixes_df = stored(
            frequent_df.observe(observation, F.count_if(is_full_width).alias("open")),
            "term-prefixes",
        )
        complete_term_dfs.append(
            prefixes_df.filter(~is_full_width).withColumnRenamed("prefix", "term")
        )
        if not observation.get["open"]:
            return reduce(DataFrame.union, complete_term_dfs)
        long_terms_df = partial_counts_df.filter(F.length("term") >= width).select(
            "lang", "block", "term", "leads", prefix
        )
        candidates_df = skew_safe_join(
            long_terms_df,
            prefixes_df.filter(is_full_width),
            ["lang", "prefix"],
            ["block"],
            "left_semi",
        ).drop("prefix")


def _count_terms_by_block(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        starts = np.flatnonzero(
            flag_run_starts(batch["lang"].dictionary_encode().indices.to_numpy())
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield from _count_block_terms(batch[start:stop])


def _count_block_terms(block: pa.RecordBatch) -> Batches:
    """Emit a row per distinct term in a single-language block, with its prefix (``leads``) and per-source counts."""
    text_bytes = RaggedArray.from_binary(block["text"])
    normalized = RaggedArray(
        np.frombuffer(text_bytes.values.tobytes().translate(_TERM_BYTES), np.uint8),
        text_bytes.offsets,
    )
    words, occurrences = split_words(normalized.to_binary().view(pa.string()))
    if not len(occurrences.values):
        return
    # The vocabulary may include the empty string, which sorts first and has no occurrences, so skip it.
    sort_order = pc.sort_indices(words).to_numpy()[words.index("").as_py() >= 0 :]
    terms = words.view(pa.binary()).take(sort_order)
    term_ids = np.zeros(len(words), np.int64)
    term_ids[sort_order] = np.arange(len(sort_order))
    doc_terms, counts = count_words(
        RaggedArray(term_ids[occurrences.values], occurrences.offsets)
    )

    sources = block["source"].dictionary_encode()
    term_source_keys, key_indices = np.unique(
        doc_terms.values << 32 | sources.indices.to_numpy()[doc_terms.owners()],
        return_inverse=True,
    )
    term_offsets = pa.array(
        np.searchsorted(term_source_keys >> 32, np.arange(len(terms) + 1)), pa.int32()
    )
    yield pa.record_batch(
        {
            "lang": pa.repeat(block["lang"][0], len(terms)),
            "block": pa.repeat(
                hash((len(text_bytes.values), len(terms), len(term_source_keys))),
                len(terms),
            ),
            "term": terms,
            "leads": _count_prefix_documents(terms, doc_terms).to_lists(),
            "sources": pa.ListArray.from_arrays(
                term_offsets, sources.dictionary.take(term_source_keys & 0xFFFFFFFF)
            ),
            "counts": pa.ListArray.from_arrays(
                term_offsets, np.bincount(key_indices, counts).astype(np.int64)
            ),
        }
    )


def _count_prefix_documents(
    terms: pa.BinaryArray, doc_terms: RaggedArray
) -> RaggedArray:
    """For each of the sorted ``terms`` and each level, count the documents where it is the first term with its prefix.

    Summing over all terms that share a prefix gives the prefix's document frequency without double counting.
    """
    num_levels = (
        np.searchsorted(
            _PREFIX_WIDTHS, pc.binary_length(terms).to_numpy(), side="right"
        )
        + 1
    )
    doc_counts = RaggedArray.from_lengths(
        np.zeros(num_levels.sum(), np.int32), num_levels
    )
    doc_indices = doc_terms.owners()
    term_ids = doc_terms.values
    prefix_ids = np.zeros(len(terms), np.int32)
    for level in range(num_levels.max()):
        active_ids = np.flatnonzero(num_levels > level)
        is_active = num_levels[term_ids] > level
        doc_indices = doc_indices[is_active]
        term_ids = term_ids[is_active]
        prefix_ids[active_ids] = (
            pc.binary_slice(terms.take(active_ids), 0, _PREFIX_WIDTHS[level])
            .dictionary_encode()
            .indices
        )
        first_term_ids = term_ids[flag_run_starts(doc_indices, prefix_ids[term_ids])]
        doc_counts.values[doc_counts.offsets[active_ids] + level] = np.bincount(
            first_term_ids, minlength=len(terms)
        )[active_ids]
    return doc_counts

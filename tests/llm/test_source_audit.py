"""Test the source audit against a reference implementation that counts every term in every document."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paygauge.llm import frequent_terms, queries_sql
from paygauge.llm.frequent_terms import FIRST_PREFIX_BYTES, count_frequent_terms
from paygauge.llm.queries import source_divergences
from paygauge.llm.source_audit import AuditSettings, audit_sources
from tests.compare import create_dataframe, sort_rows, to_sorted_tuples
from tests.llm.corpus import (
    assert_matches_sql,
    make_edge_case_documents,
    generate_text,
    write_table,
)

SCHEMA = "text STRING, lang STRING, source STRING"


def extract_terms(text):
    return re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())


def reference_audit(rows, settings):
    docs_by_lang = defaultdict(lambda: defaultdict(list))
    audit_rows = []
    for text, lang, source in rows:
        docs_by_lang[lang or ""][source or ""].append(extract_terms(text))
    for lang, docs_by_source in docs_by_lang.items():
        lang_docs = sum(docs_by_source.values(), [])
        doc_frequencies = Counter(term for terms in lang_docs for term in set(terms))
        vocabulary = [
            term
            for term in doc_frequencies
            if doc_frequencies[term] >= settings.min_documents
        ]

        def compute_shares(documents):
            counts = Counter(term for terms in documents for term in terms)
            total = sum(counts[term] + settings.smoothing for term in vocabulary)
            return {
                term: 1 + settings.scale * (counts[term] + settings.smoothing) // total
                for term in vocabulary
            }, counts

        lang_shares, shares_by_source = compute_shares(lang_docs)[0], {
            source: compute_shares(source_docs)[0]
            for source, source_docs in docs_by_source.items()
        }
        for source, documents in docs_by_source.items():
            shares, counts = compute_shares(documents)
            distances = {
                name.encode(): sum(
                    abs(shares[term] - shares_by_source[name][term])
                    for term in vocabulary
                )
                for name in shares_by_source
            }
            excess = {
                term: shares[term] - lang_shares[term]
                for term in vocabulary
                if counts[term] and shares[term] > lang_shares[term]
            }
            del distances[source.encode()]
            for part, values, limit in (
                ("pair", distances, None),
                ("term", excess, settings.top_terms),
            ):
                ranked = sorted(values, key=lambda item: (-values[item], item))[:limit]
                audit_rows += [
                    (lang, source, part, item.decode(), values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sort_rows(audit_rows)


@given(
    st.lists(
        st.lists(st.text("aBя", max_size=12), max_size=6).map("-".join),
        min_size=1,
        max_size=8,
    )
)
def test_lead_counts_sum_to_prefix_document_frequency(texts):
    block = pa.record_batch(
        {"lang": ["en"] * len(texts), "source": ["web"] * len(texts), "text": texts}
    )
    actual, expected = Counter(), Counter()
    for row in (
        row
        for batch in frequent_terms._count_block_terms(block)
        for row in batch.to_pylist()
    ):
        for level, lead_count in enumerate(row["leads"]):
            actual[level, row["term"][: FIRST_PREFIX_BYTES << level]] += lead_count
    for level, width in enumerate(FIRST_PREFIX_BYTES << shift for shift in range(6)):
        for text in texts:
            expected.update(
                {
                    (level, term[:width])
                    for term in extract_terms(text)
                    if not level or 2 * len(term) >= width
                }
            )
    assert actual == expected


def test_infrequent_prefixes_are_pruned(spark, monkeypatch):
    prefixes_by_level = []
    original_stored = frequent_terms.stored

    def stored_spy(df, label):
        stored_df = original_stored(df, label)
        if "prefix" in stored_df.columns:
            prefixes_by_level.append(
                sorted(row.prefix.decode() for row in stored_df.collect())
            )
        return stored_df

    monkeypatch.setattr(frequent_terms, "stored", stored_spy)
    texts = [
        "a interpolate interesting",
        "a interpolation interesting inter",
        "rarely rarest rareness " + "x" * 999,
    ]
    counts_df = count_frequent_terms(
        create_dataframe(spark, [(text, "en", "web") for text in texts], SCHEMA),
        min_documents=2,
    )
    assert prefixes_by_level == [
        ["a", "inte"],
        ["interest", "interpol"],
        ["interesting"],
    ]
    assert to_sorted_tuples(counts_df) == [
        ("en", "web", b"a", 2),
        ("en", "web", b"interesting", 2),
    ]


@pytest.mark.parametrize("tiles", [{}, {"tile_sources": 2, "tile_terms": 30}])
def test_audit_matches_reference_for_any_tile_size(spark, large_corpus_plans, tiles):
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["a", "B", "é", "𝔃", "ｚ", "", None]
    langs = enumerate(["en", "ru"] * 60)
    rows = [
        (generate_text(seed, rng.randint(0, 40), lang), lang, rng.choice(sources))
        for seed, lang in langs
    ]
    rows += [
        (f"ÄÖ äö Mixed_CASE9{'long' * 40}\x00\x7f\x80 🚀", "en", source)
        for source in ("a", "a", "B")
    ]
    rows += [
        (None, "en", "silent"),
        ("12 34", None, "x"),
        ("once", "", "y"),
        (None, None, None),
        ("alone", "xx", "a"),
    ]
    settings = AuditSettings(min_documents=3, top_terms=7, **tiles)
    assert to_sorted_tuples(
        audit_sources(create_dataframe(spark, rows, SCHEMA).repartition(3), settings)
    ) == reference_audit(rows, settings)


def test_shares_stay_exact_when_intermediates_exceed_64_bits(spark):
    rows = [(10**15 + 7, 3 * 10**15 + 26, 2), (2**62 - 6, 2**62, 0), (0, 0, 1)]
    counts_df = create_dataframe(
        spark, rows, "count BIGINT, total BIGINT, n_terms BIGINT"
    )
    actual = [
        share
        for (share,) in counts_df.select(
            AuditSettings().share("count", "total")
        ).collect()
    ]
    assert actual == [
        1 + 10**9 * (count + 5) // (total + 5 * n_terms)
        for count, total, n_terms in rows
    ]


def test_source_divergences_match_sql(spark, sample_dir, tmp_path):
    edge_case_rows = [
        (doc_id, text, lang, source, size)
        for doc_id, text, lang, _, size in make_edge_case_documents()
        for source in ("a", None)
    ]
    for data_dir in sample_dir, write_table(
        tmp_path, "documents", edge_case_rows + make_edge_case_documents()[::2]
    ):
        assert_matches_sql(
            source_divergences(spark, data_dir),
            queries_sql.SOURCE_DIVERGENCES_SQL,
            data_dir,
            "documents",
        )

"""Queries that run each corpus operator with its default settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge.cluster import spread
from paygauge.llm import ranked_bpe
from paygauge.llm.exact_dedup import find_exact_duplicates
from paygauge.llm.html_extraction import extract_articles
from paygauge.llm.language import LanguageProfiles
from paygauge.llm.lm_scoring import score_documents
from paygauge.llm.neighbours import nearest_neighbours
from paygauge.llm.packing import chunk_documents, pack_chunks, compute_pool_count
from paygauge.llm.sentence_pieces import encode_documents
from paygauge.llm.sharding import assign_shards
from paygauge.llm.simhash import find_near_duplicates
from paygauge.llm.source_audit import audit_sources
from paygauge.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

BYTE_BPE_FILE = "byte_bpe_50k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
SHARDS = 24
NEIGHBOURS, QUERY_EVERY = 20, 20
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share, using profiles fitted on three quarters of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=4)
    prediction = LanguageProfiles.fit(docs.filter(~held_out)).identify(spark)
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.share AS score",
        "array_join(verdict.proportions.lang, ' ') AS languages",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, identify the row to keep among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, split by language, source and length."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    assigned = assign_shards(
        _read_table(spark, data_dir, "documents"),
        shards=SHARDS,
        carry={"text_crc32": checksum},
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to trees trained on rule-labelled pages."""
    return classify_urls(_read_table(spark, data_dir, "pages"), URL_RULES).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an attention model and a unigram model, holding out a seventh."""
    return score_documents(
        _read_documents(spark, data_dir),
        get_tokenizer_path(BYTE_BPE_FILE),
        _is_held_out(one_in=7),
    )


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return pack_documents(_read_documents(spark, data_dir), keep_ids=False)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (Hamming distance <= 3)."""
    components = find_near_duplicates(_read_documents(spark, data_dir))
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentence_piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token ids and decoded text."""
    model_file = get_tokenizer_path(PIECE_MODEL_FILE)
    return encode_documents(
        _read_documents(spark, data_dir), model_file, add_end=True, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = spread(_read_table(spark, data_dir, "pages"), "page_id")
    return extract_articles(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded bytes."""
    ranks_file = get_tokenizer_path(BYTE_RANKS_FILE)
    return ranked_bpe.encode_documents(
        _read_documents(spark, data_dir), ranks_file, with_decoded=True
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {ranked_bpe.ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, return pairwise term-distribution distances between sources and each source's top 50 key terms."""
    return audit_sources(_read_documents(spark, data_dir))


def pack_documents(docs: DataFrame, keep_ids: bool) -> DataFrame:
    """Chunk and pack ``docs``, adding a checksum of each chunk's ids. Dropping the ids keeps the shuffle small."""
    chunks = chunk_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE), END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", F.crc32("ids"))
    packed = pack_chunks(
        chunks if keep_ids else chunks.drop("ids"), compute_pool_count(docs)
    )
    output_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packed.select([*output_cols, "ids"] if keep_ids else output_cols)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read_table(spark, data_dir, "documents"), "doc_id")


def _is_held_out(one_in: int) -> Column:
    """Flag the documents held out from training, based on a checksum of their id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in).eqNullSafe(
        2
    )

"""Queries that run each operator with production settings on a data directory and reduce the output to digests.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding, label) and
``pages`` (page_id, url, html). Tokenizer files are loaded from the directory given by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from patronage.llm.dedup.simhash import find_near_duplicate_groups
from patronage.llm.dedup.substrings import compute_substring_removals
from patronage.llm.filters.license_templates import BASE_PHRASES, NOTICES
from patronage.llm.filters.licenses import scan_licenses
from patronage.llm.filters.toxicity import THRESHOLD, ToxicityModel
from patronage.llm.pages.extraction import MainTextModel
from patronage.llm.tokens.bpe import BytePairCodec
from patronage.llm.tokens.ids import ID_BYTES
from patronage.llm.tokens.packing import split_into_pieces, assign_pieces_to_sequences
from patronage.llm.tokens.store import read_token_store, write_token_store
from patronage.llm.tokens.tokenizer import tokenize, resolve_tokenizer_path
from patronage.llm.vectors.duplicates import find_embedding_duplicates
from patronage.llm.vectors.topk import quantize, top_k
from patronage.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return compute_packing_layout(read_table(spark, data_dir, "documents"))


def compute_packing_layout(documents: DataFrame) -> DataFrame:
    """Return each piece's position in a 4096-token sequence and a checksum of its ids. The EOS token id is 1."""
    pieces = split_into_pieces(
        tokenize(
            documents, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1, packed=True
        ),
        SEQUENCE_TOKENS,
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by inner product, with components quantized to 1/256."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 256)
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most indicative terms. 20% of labels are held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    return (
        ToxicityModel.fit(documents, read_training_labels(spark, data_dir))
        .assess(documents)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (col("score") >= THRESHOLD).cast("int").alias("predicted"),
            concat_ws(",", "terms").alias("terms"),
            get(col("neighbours.doc_id"), 0).alias("nearest_example"),
        )
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store with EOS token id 0, then read it back and summarize each document."""
    path = (create_scratch_folder(spark, "tokens") / "store").path
    documents = read_table(spark, data_dir, "documents")
    write_token_store(
        tokenize(
            documents, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0, packed=True
        ),
        path,
    )
    return read_token_store(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = MainTextModel.fit_to_crawl(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and are connected by a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest similarity score."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), BASE_PHRASES + NOTICES
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(array_size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "concat_ws(',', sort_array(array_distinct(base.label))) AS base_labels",
        "concat_ws(',', sort_array(array_distinct(matches.label))) AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams that occur in an earlier document, and hash the remaining words."""
    remaining_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return compute_substring_removals(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(remaining_text, lit("")), 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0

"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.cli import common
from patronage.llm.dedup import simhash, substrings
from patronage.llm.filters.licenses import scan_licenses
from patronage.llm.filters.toxicity import ToxicityModel
from patronage.llm.pages.extraction import SAMPLE_PAGES, MainTextModel
from patronage.llm.tokens.bpe import BytePairCodec
from patronage.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from patronage.llm.tokens.store import write_token_store
from patronage.llm.tokens.tokenizer import tokenize
from patronage.llm.vectors import duplicates, topk
from patronage.session import build_session


def extract(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Replace each page's HTML with its extracted main text, training on labelled examples if provided."""
    labels = (
        rows.sparkSession.read.parquet(arguments.labels) if arguments.labels else None
    )
    return MainTextModel.fit_to_crawl(
        rows, labels, sample_pages=arguments.sample_pages
    ).extract(rows)


def toxicity(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Score each document for toxicity and report the terms and labelled examples that explain the score."""
    return ToxicityModel.fit(
        rows, rows.sparkSession.read.parquet(arguments.labels)
    ).assess(rows)


def licenses(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Detect license text in each document."""
    return scan_licenses(rows)


def near_dedup(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Deduplicate documents with SimHash, keeping one per group of near duplicates."""
    return simhash.drop_near_duplicates(rows, max_distance=arguments.bits)


def substring_dedup(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Remove substrings that also appear in an earlier document."""
    return substrings.remove_duplicate_substrings(rows, arguments.words)


def embedding_dedup(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return duplicates.find_embedding_duplicates(rows, arguments.cosine)


def search(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each row of a query table."""
    queries = rows.sparkSession.read.parquet(arguments.queries)
    return topk.top_k(
        topk.quantize(queries, arguments.scale),
        topk.quantize(rows, arguments.scale),
        arguments.k,
    )


def encode(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return BytePairCodec(rows.sparkSession, arguments.tokenizer).encode(rows)


def pack(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of little-endian 32-bit ids."""
    encoded = tokenize(rows, arguments.tokenizer, end_id=arguments.end_id, packed=True)
    return assemble_sequences(
        assign_pieces_to_sequences(
            split_into_pieces(encoded, arguments.capacity), arguments.capacity
        )
    )


def store(rows: DataFrame, arguments: Namespace) -> None:
    """Tokenize the documents into an entropy-coded token store."""
    write_token_store(
        tokenize(rows, arguments.tokenizer, end_id=arguments.end_id, packed=True),
        arguments.out,
    )


# CLI options per operator. Required options map to their type, and optional ones to their default value.
_OPTIONS = {
    extract: {"--labels": "", "--sample-pages": SAMPLE_PAGES},
    toxicity: {"--labels": str},
    licenses: {},
    near_dedup: {"--bits": simhash.MAX_DISTANCE},
    substring_dedup: {"--words": substrings.WINDOW_WORDS},
    embedding_dedup: {"--cosine": duplicates.THRESHOLD},
    search: {"--queries": str, "--k": 5, "--scale": 256},
    encode: {"--tokenizer": str},
    pack: {"--tokenizer": str, "--end-id": int, "--capacity": 4096},
    store: {"--tokenizer": str, "--end-id": int},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run an operator and return the exit code. If ``spark`` is omitted, create a session and stop it afterwards."""
    parser = ArgumentParser(prog="python -m patronage.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for operator, options in _OPTIONS.items():
        subparser = subparsers.add_parser(
            operator.__name__.replace("_", "-"), help=operator.__doc__
        )
        subparser.set_defaults(handler=_apply, operator=operator)
        for name, value in {"--source": str, "--out": str, **options}.items():
            if isinstance(value, type):
                subparser.add_argument(name, type=value, required=True)
            else:
                subparser.add_argument(
                    name, type=type(value), default=value, help="default: %(default)r"
                )
    arguments = parser.parse_args(argv)
    if spark:
        return common.execute(arguments, spark)
    with build_session() as session:
        return common.execute(arguments, session)


def _apply(arguments: Namespace, spark: SparkSession) -> None:
    if (
        result := arguments.operator(spark.read.parquet(arguments.source), arguments)
    ) is not None:
        result.write.parquet(arguments.out)

"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from patronage.llm.tokens.tokenizer import resolve_tokenizer_path
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    " it's  they'll\n\n we'd\tDON'T ",
    "naïve CAFÉ İstanbul ΟΔΟΣ é ́x. 中文字符 😀👍🏽",
    "no  break  　wide\u0085 \x1c\x00 end  ",
    "a\n <|endoftext|> b<|endoftext|><|endoftext|>.<|startoftext|> <|ENDOFTEXT|>",
    "3.14, 1,000!? wait... x.'s a.b,c;d",
    "a" * 1000 + " " + "ab" * 777 + "=" * 300 + " " * 400 + "z",
]


def prose(random: Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{random.randrange(vocabulary)}" for _ in range(words))


def documents(
    spark: SparkSession, texts: Iterable, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from texts or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(
    tokenizer: Tokenizer, texts: Iterable[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def crc32_of(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}

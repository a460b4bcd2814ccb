"""CLI smoke tests for each operator."""

import pytest

from patronage.cli.common import EXIT_OK, EXIT_REJECTED
from patronage.llm.cli import main
from patronage.llm.queries import BYTE_TOKENIZER
from patronage.llm.tokens.tokenizer import resolve_tokenizer_path
from tests.support import data_dir


@pytest.mark.parametrize(
    ("command", "table", "column"),
    [
        ("extract", "pages", "text"),
        ("toxicity --labels={data}/labels.parquet", "documents", "neighbours"),
        ("licenses", "documents", "matches"),
        ("near-dedup", "documents", "source"),
        ("substring-dedup --words=50", "documents", "source"),
        ("embedding-dedup", "embeddings", "kept"),
        ("search --queries={data}/embeddings.parquet --k=2", "embeddings", "rank"),
        ("encode --tokenizer={tokenizer}", "documents", "ids"),
        (
            "pack --tokenizer={tokenizer} --end-id=50256 --capacity=512",
            "documents",
            "doc_ids",
        ),
        ("store --tokenizer={tokenizer} --end-id=50256", "documents", "checkpoint"),
    ],
)
def test_command_writes_output(spark, tmp_path, command, table, column):
    paths = {
        "data": data_dir("sf0.001"),
        "tokenizer": resolve_tokenizer_path(BYTE_TOKENIZER),
    }
    args = [arg.format(**paths) for arg in command.split()]
    assert (
        main(
            [
                *args,
                f"--source={paths['data']}/{table}.parquet",
                f"--out={tmp_path}/out",
            ],
            spark,
        )
        == EXIT_OK
    )
    assert not spark.read.parquet(f"{tmp_path}/out").select(column).isEmpty()


def test_invalid_parameter_is_rejected(spark, tmp_path):
    source_arg = f"--source={data_dir('sf0.001')}/documents.parquet"
    assert (
        main(
            ["substring-dedup", "--words=0", source_arg, f"--out={tmp_path}/out"], spark
        )
        == EXIT_REJECTED
    )

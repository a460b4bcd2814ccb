"""Customer segmentation by recency, frequency and monetary value.

The exit code is 0 on success, 1 if the job failed, and 2 if the parameters are invalid.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from patronage.cli import common, model, report, segment, store, stream
from patronage.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="patronage", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for module in (segment, store, stream, model, report):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. If ``spark`` is omitted, create a session and stop it afterwards."""
    arguments = build_parser().parse_args(argv)
    if spark:
        return common.execute(arguments, spark)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    with build_session() as session:
        return common.execute(arguments, session)

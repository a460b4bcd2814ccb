"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.

Every stage processes texts without truncation, returns empty output for empty input, and depends only on ``doc_id``
and ``text``. The filtering stages pass through all other columns regardless of name or value, and packing drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from patronage.llm.dedup.simhash import drop_near_duplicates
from patronage.llm.dedup.substrings import remove_duplicate_substrings
from patronage.llm.filters.toxicity import ToxicityModel
from patronage.llm.queries import (
    compute_packing_layout,
    read_table,
    read_training_labels,
)
from patronage.sources.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5.

    The model is trained on the documents and labels in ``sf_dir``, so ``docs`` needs no labelled rows. Null and empty
    texts score like any text without informative words. Duplicate rows and rows with a null id are scored normally.
    """
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return model.drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and blank texts form one group. Identical rows are deduplicated, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller id, and drop documents that this leaves empty.

    ``n_chars`` is recomputed. Null and empty texts are unchanged, identical rows are not deduplicated against each
    other, and rows with a null id are dropped.
    """
    deduped = remove_duplicate_substrings(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are all packed, and chunks
    of equal length are placed in id order.
    """
    return compute_packing_layout(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Label score codes with user-defined rule sets instead of the standard sub-segments.

A rule has a ``rule_id``, a ``scheme``, a ``priority``, a ``code_pattern`` and a ``label_text``. A pattern has
three positions, each a digit from 1 to 5 or a range such as ``[2-4]``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    min_by,
    rlike,
    size,
    struct,
    when,
)

from patronage.functions.constants import constant_array
from patronage.functions.scores import SCORE_CODES
from patronage.operators.joins import skew_join
from patronage.sources.scratch import materialize

log = logging.getLogger(__name__)

PATTERN_SYNTAX = r"\A(?:[1-5]|\[[1-5]-[1-5]\]){3}\z"
REVERSED_RANGE = r"2-1|3-[12]|4-[1-3]|5-[1-4]"


def rule_validation_error() -> Column:
    """Return a rule's validation error, or null if the rule is valid."""
    pattern = col("code_pattern")
    return (
        when(col("scheme").isNull(), "no scheme")
        .when(col("label_text").isNull(), "no label")
        .when(pattern.isNull() | ~pattern.rlike(PATTERN_SYNTAX), "malformed pattern")
        .when(pattern.rlike(REVERSED_RANGE), "reversed range")
    )


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that are ignored as invalid, with the validation error in ``problem``."""
    return rules.withColumn("problem", rule_validation_error()).filter(
        col("problem").isNotNull()
    )


def log_invalid_rules(rules: DataFrame) -> None:
    for rule in (
        find_invalid_rules(rules).select("rule_id", "problem").toLocalIterator()
    ):
        log.warning("label rule %s is ignored: %s", rule.rule_id, rule.problem)


def matching_codes() -> Column:
    """Return the score codes that a rule matches, or an empty array if the rule is invalid."""
    # Valid patterns are safe to run as regular expressions. Invalid patterns are never evaluated.
    matched = F.filter(
        constant_array(SCORE_CODES, "string"),
        lambda code: rlike(code, col("code_pattern")),
    )
    return when(rule_validation_error().isNull(), matched).otherwise(array())


def resolve_rules(rules: DataFrame) -> DataFrame:
    """Resolve the ``rule_id`` and ``label_text`` for each of the 125 ``rfm_score`` values in each scheme.

    Precedence is by ascending priority (nulls last), then ascending rule ID. Unmatched codes fall back to the
    code itself as the label.
    """
    matches = rules.select("*", explode(matching_codes()).alias("rfm_score"))
    schemes = rules.select("scheme").filter(col("scheme").isNotNull()).distinct()
    fallbacks = schemes.withColumn(
        "rfm_score", explode(constant_array(SCORE_CODES, "string"))
    )
    fallbacks = fallbacks.withColumn("label_text", col("rfm_score"))

    precedence = struct(
        col("rule_id").isNull(), col("priority").isNull(), "priority", "rule_id"
    )
    return (
        matches.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy("scheme", "rfm_score")
        .agg(min_by(struct("rule_id", "label_text"), precedence).alias("winner"))
        .select("scheme", "rfm_score", "winner.*")
    )


def label_by_rules(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one labeled row per scored customer and scheme. Rules are evaluated per code, not per customer."""
    log_invalid_rules(rules)
    return skew_join(
        customers, materialize(resolve_rules(rules)), ["rfm_score"], "inner"
    )


def audit_rules(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Report each rule's validation error and its counts of codes matched, codes won and customers labeled."""
    # Small enough to broadcast: one row per score code.
    customer_counts = broadcast(
        customers.groupBy("rfm_score").agg(count("track_id").alias("customers"))
    )
    rule_usage = (
        resolve_rules(rules)
        .join(customer_counts, "rfm_score", "left")
        .groupBy("rule_id")
        .agg(
            count("*").cast("int").alias("codes_won"),
            F.sum("customers").alias("customers"),
        )
    )
    rule_details = rules.select(
        "rule_id",
        "scheme",
        rule_validation_error().alias("problem"),
        size(matching_codes()).alias("codes_matched"),
    )
    return rule_details.join(rule_usage, "rule_id", "left").fillna(
        {"codes_won": 0, "customers": 0}
    )

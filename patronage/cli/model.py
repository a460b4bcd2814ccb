"""The ``model`` commands: fit and save a model, or score a later period with a saved model."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from patronage.cli import common
from patronage.errors import InvalidParameters
from patronage.models import propensity
from patronage.models.clusters import ClusterModel, compute_clustering_metrics
from patronage.models.repeat_buying import (
    RepeatBuyingModel,
    aggregate_daily_spend,
    compute_purchase_histories,
)
from patronage.operators.ids import filter_identified
from patronage.operators.metrics import compute_metrics
from patronage.operators.windows import DateWindow
from patronage.sources.folders import Folder
from patronage.sources.parquet import write_parquet

KINDS = ("clusters", "churn", "spend", "repeat-buying")


def add_commands(subparsers: common.Commands) -> None:
    actions = subparsers.add_parser(
        "model", help="Fit a model, or score with one."
    ).add_subparsers(required=True)
    shared_args = (
        common.folder_argument,
        common.source_arguments,
        common.columns_argument,
        common.window_arguments,
    )
    fit_parser = common.add_command(actions, "fit", fit, *shared_args)
    score_parser = common.add_command(actions, "score", score, *shared_args)
    score_parser.add_argument(
        "--out",
        required=True,
        metavar="PATH",
        help="a new folder for the scores, as Parquet",
    )
    for parser in (fit_parser, score_parser):
        parser.add_argument("kind", choices=KINDS)


def fit(arguments: Namespace, spark: SparkSession) -> None:
    """Fit a model on a date window and save it as the next version in the model folder.

    Churn and spend models are evaluated on the 90 days after the window, so their report needs source data for them.
    """
    transactions, window = common.load_transactions_and_window(arguments, spark)
    if arguments.kind == "clusters":
        ClusterModel.fit(compute_clustering_metrics(transactions, window)).save(
            spark, arguments.folder
        )
    elif arguments.kind == "repeat-buying":
        RepeatBuyingModel.fit(_build_purchase_histories(transactions, window)).save(
            spark, arguments.folder
        )
    else:
        train = (
            propensity.predict_churn
            if arguments.kind == "churn"
            else propensity.predict_spend
        )
        sales = common.load_transactions(arguments, spark, exact_money=True)
        train(propensity.Backtest.build(transactions, sales, window), arguments.folder)


def score(arguments: Namespace, spark: SparkSession) -> None:
    """Score the customers in a date window with the latest saved model version."""
    if Folder(spark, arguments.out).exists():
        raise InvalidParameters(f"{arguments.out} already exists")
    transactions, window = common.load_transactions_and_window(arguments, spark)
    if arguments.kind == "clusters":
        scores = ClusterModel.load(spark, arguments.folder).assign(
            compute_clustering_metrics(transactions, window)
        )
    elif arguments.kind == "repeat-buying":
        scores = RepeatBuyingModel.load(spark, arguments.folder).predict(
            _build_purchase_histories(transactions, window)
        )
    else:
        predict = (
            propensity.churn_probability
            if arguments.kind == "churn"
            else propensity.predicted_spend
        )
        prediction = predict(propensity.LinearModel.load(spark, arguments.folder))
        scores = compute_metrics(filter_identified(transactions), window).select(
            "track_id", prediction
        )
    write_parquet(scores, arguments.out)


def _build_purchase_histories(transactions: DataFrame, window: DateWindow) -> DataFrame:
    return compute_purchase_histories(
        aggregate_daily_spend(transactions, window), window
    )

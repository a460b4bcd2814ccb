"""Default reporting periods and the customer scores used as input to most reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.scoring import score_customers
from patronage.operators.windows import DateWindow
from patronage.sources.retail import read_transactions

REPORTING_YEAR = DateWindow(date(2024, 1, 1), date(2024, 12, 31))
BASELINE_YEAR = REPORTING_YEAR.year_earlier()
BOTH_YEARS = DateWindow.spanning([BASELINE_YEAR, REPORTING_YEAR])
FISCAL_YEAR = DateWindow(date(2024, 4, 1), date(2025, 3, 31))


def get_scored_customers(
    spark: SparkSession, data_dir: str, window: DateWindow
) -> DataFrame:
    """Return RFM scores and segment labels for every customer in the window."""
    return score_customers(read_transactions(spark, data_dir), window)

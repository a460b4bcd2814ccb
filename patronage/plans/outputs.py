"""Output locations of the job's two tables, and the schemas used to read them back."""

from __future__ import annotations

import configparser
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from patronage.errors import InvalidParameters
from patronage.functions.money import MONEY_TYPE
from patronage.operators.mapping import ColumnMap
from patronage.plans.segmentation import Options
from patronage.sources.csv_tables import CsvHistory
from patronage.sources.folders import Folder

_CUSTOMER_SCHEMA = """
    uid string, track_id string {dimensions}, frequency bigint,
    min_tranx_date timestamp, max_tranx_date timestamp, recency int, monetary_value {money} {orders},
    start_date date, end_date date, total_latency bigint,
    r_score int, f_score int, m_score int, rfm_score string, rfm_score_avg double, final_rfm_score int,
    segments string, sub_segments string
"""
_SEGMENT_SCHEMA = """
    segments string, sub_segments string {dimensions}, total_customers bigint,
    monetary_value_range string, range_of_recency string, range_of_frequency string,
    min_monetary_value {money}, max_monetary_value {money}, min_recency int, max_recency int,
    min_frequency bigint, max_frequency bigint, avg_monetary_value double,
    r_score double, f_score double, m_score double,
    range_of_rfm_score string, final_rfm_score double, rfm_score_avg double, date_range string,
    total_recency bigint, total_frequency bigint, total_monetary_value {money},
    total_latency bigint, avg_latency double {orders}
"""


def _format_schema(template: str, columns: ColumnMap, options: Options) -> str:
    return template.format(
        dimensions="".join(
            f", {name} string" for name in (*options.peer_group, *columns.dimensions)
        ),
        money=MONEY_TYPE if options.exact_money else "double",
        orders=", total_orders double" if "orders" in columns.sources else "",
    )


@dataclass(frozen=True)
class Outputs:
    """The customer and segment output directories of an environment."""

    customers_dir: str
    segments_dir: str

    def __post_init__(self) -> None:
        customers_path, segments_path = (
            f"{path.rstrip('/')}/" for path in (self.customers_dir, self.segments_dir)
        )
        if customers_path == segments_path:
            raise InvalidParameters(
                "settings: the customer table and the segment table need different folders"
            )

    @classmethod
    def under(cls, base_path: str) -> Outputs:
        return cls(f"{base_path}/customers", f"{base_path}/segments")

    def nested(self, name: str) -> Outputs:
        """Return outputs that point to the subdirectory ``name`` of each output directory."""
        return Outputs(f"{self.customers_dir}/{name}", f"{self.segments_dir}/{name}")

    def read_customers(
        self, spark: SparkSession, columns: ColumnMap, options: Options = Options()
    ) -> DataFrame:
        """Read all published customer rows with their ``run_id``. The column map and options determine the schema."""
        return CsvHistory(spark, self.customers_dir).read(
            _format_schema(_CUSTOMER_SCHEMA, columns, options)
        )

    def read_segments(
        self, spark: SparkSession, columns: ColumnMap, options: Options = Options()
    ) -> DataFrame:
        """Read all published segment rows with their ``run_id``."""
        return CsvHistory(spark, self.segments_dir).read(
            _format_schema(_SEGMENT_SCHEMA, columns, options)
        )


def load_environments(spark: SparkSession, path: str) -> dict[str, Outputs]:
    """Read an INI file with one section per environment, skipping sections that lack either output directory.

    A path without a URI scheme is tried locally first; anything else is read through the Hadoop file system.
    """
    config = configparser.ConfigParser(interpolation=None)
    try:
        is_local = not urlparse(path).scheme and Path(path).exists()
        config.read_string(
            Path(path).read_text("utf-8")
            if is_local
            else Folder(spark, path).read_text()
        )
    except (OSError, Py4JError, configparser.Error) as error:
        raise InvalidParameters(f"settings: cannot read {path}") from error
    return {
        name: Outputs(config[name]["customers_dir"], config[name]["segments_dir"])
        for name in config.sections()
        if config[name].get("customers_dir") and config[name].get("segments_dir")
    }


def get_environment_outputs(
    environments: dict[str, Outputs], name: str | None
) -> Outputs:
    if name not in environments:
        raise InvalidParameters(
            f"settings: no customers_dir and segments_dir for environment {name!r}"
        )
    return environments[name]

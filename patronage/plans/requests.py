"""Run the job for each row in a table of user-supplied parameters."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from patronage.concurrency import map_concurrently
from patronage.errors import InvalidParameters
from patronage.functions.money import exact_total
from patronage.operators.mapping import ColumnMap
from patronage.operators.windows import parse_window
from patronage.plans.job import Job
from patronage.plans.outputs import Outputs, get_environment_outputs
from patronage.plans.segmentation import Segmentation
from patronage.sources.readers import Source, create_literal_df

log = logging.getLogger(__name__)

REQUEST_COLUMNS = (
    "request_id",
    "env",
    "source_name",
    "last_days",
    "start_date",
    "end_date",
    "dict_columns",
)
MAX_DAYS_DIGITS = 4

_TOTALS_SCHEMA = "request_id bigint, segments string, total_customers bigint, total_frequency bigint, total_monetary_value double"


@dataclass(frozen=True)
class _RequestResult:
    request_id: int
    status: str
    reason: str | None = None
    totals: DataFrame | None = None


def build_job(
    request: Row, sources: Mapping[str, Source], environments: dict[str, Outputs]
) -> Job:
    """Validate a request and build its job. Values are not trimmed or case-folded.

    Tables are written to ``request_id=<id>`` under the environment's output directories. The run id is derived
    from the request id, so reprocessing the same requests publishes only the missing tables.
    """
    outputs = get_environment_outputs(environments, request.env).nested(
        f"request_id={request.request_id}"
    )
    if request.source_name not in sources:
        raise InvalidParameters(f"unknown source {request.source_name!r}")
    columns = ColumnMap.from_json(request.dict_columns)
    window = parse_window(request.last_days, request.start_date, request.end_date)
    if len(request.last_days or "") > MAX_DAYS_DIGITS:
        raise InvalidParameters(
            f"window: days may have at most {MAX_DAYS_DIGITS} digits"
        )
    segmentation = Segmentation(columns, window)
    return Job(
        sources[request.source_name],
        segmentation,
        outputs,
        run_id=f"request{request.request_id}",
    )


def run_requests(
    requests: DataFrame,
    sources: Mapping[str, Source],
    environments: dict[str, Outputs],
    *,
    concurrency: int = 4,
) -> DataFrame:
    """Run the valid requests concurrently and return a status report covering every request.

    A ``done`` request has one row of totals per value segment. A ``rejected``, ``empty`` (no rows in the window)
    or ``failed`` request has a single row with null totals. Requests are isolated from each other.
    """
    spark = requests.sparkSession
    run_request = partial(_try_run_request, spark, sources, environments)
    request_rows = requests.select(*REQUEST_COLUMNS).toLocalIterator()
    results = map_concurrently(spark, run_request, request_rows, at_once=concurrency)

    statuses = create_literal_df(
        spark,
        [(result.request_id, result.status, result.reason) for result in results],
        "request_id bigint, status string, reason string",
    )
    totals_dfs = (result.totals for result in results if result.totals is not None)
    totals = reduce(
        DataFrame.unionByName, totals_dfs, create_literal_df(spark, [], _TOTALS_SCHEMA)
    )
    segment_totals = totals.groupBy("request_id", "segments").agg(
        F.sum("total_customers").alias("total_customers"),
        F.sum("total_frequency").alias("total_frequency"),
        exact_total(col("total_monetary_value")).alias("total_monetary_value"),
    )
    is_empty = (col("status") == "done") & col("segments").isNull()
    return statuses.join(segment_totals, "request_id", "left").select(
        "request_id",
        "segments",
        when(is_empty, "empty").otherwise(col("status")).alias("status"),
        "total_customers",
        "total_frequency",
        "total_monetary_value",
        "reason",
    )


def _try_run_request(
    spark: SparkSession,
    sources: Mapping[str, Source],
    environments: dict[str, Outputs],
    request: Row,
) -> _RequestResult:
    try:
        job = build_job(request, sources, environments)
        job.run(spark)
        totals = job.outputs.read_segments(spark, job.segmentation.columns).select(
            lit(request.request_id).cast("bigint").alias("request_id"),
            "segments",
            "total_customers",
            "total_frequency",
            "total_monetary_value",
        )
    except InvalidParameters as error:
        log.info("request %s rejected: %s", request.request_id, error)
        return _RequestResult(request.request_id, "rejected", str(error))
    except Exception as error:
        log.exception("request %s failed", request.request_id)
        return _RequestResult(request.request_id, "failed", str(error))
    return _RequestResult(request.request_id, "done", totals=totals)

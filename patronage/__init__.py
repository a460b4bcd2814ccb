"""Customer segmentation by recency, frequency and monetary value (RFM) on Spark."""

from patronage.errors import InvalidParameters, JobFailed
from patronage.operators.mapping import ColumnMap
from patronage.operators.windows import DateWindow, LastDays
from patronage.plans.job import Job
from patronage.plans.outputs import Outputs
from patronage.plans.segmentation import Options, Segmentation
from patronage.sources.readers import Source
from patronage.sources.scratch import scratch_scope

__all__ = [
    "ColumnMap",
    "DateWindow",
    "InvalidParameters",
    "Job",
    "JobFailed",
    "LastDays",
    "Options",
    "Outputs",
    "Segmentation",
    "Source",
    "scratch_scope",
]

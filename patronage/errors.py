"""Errors that callers are expected to handle."""


class InvalidParameters(ValueError):
    """A column map, date window or setting is invalid. Raised before any row is read."""


class JobFailed(RuntimeError):
    """A run ended without writing all of its outputs."""


class ConvergenceError(JobFailed):
    """A model did not converge within the iteration limit, so nothing was saved."""

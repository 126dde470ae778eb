"""Exceptions that abort a job before it publishes any output."""


class ClaimbookError(Exception):
    """Base class for all claimbook exceptions."""


class MissingInputError(ClaimbookError):
    """Raised when a job's input does not exist or contains no usable data."""


class ConvergenceError(ClaimbookError):
    """Raised when an iterative algorithm fails to converge."""

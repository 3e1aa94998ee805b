"""Exceptions that jobs raise to their callers. Invalid arguments raise ``ValueError``."""


class JobError(RuntimeError):
    """A job aborted deliberately, leaving its previous output intact."""


class DataError(JobError):
    """The input data cannot produce a reliable result."""


class ConflictError(JobError):
    """A concurrent run is modifying, or has just modified, the same output."""

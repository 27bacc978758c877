"""Exceptions for input and configuration problems that the user can fix."""

from collections.abc import Sequence


class PollcrewError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(PollcrewError, FileNotFoundError):
    """A required table, folder or stored result does not exist."""


class MissingColumnsError(PollcrewError, ValueError):
    """An input is missing required columns, listed in `columns`."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(columns)}")
        self.columns = list(columns)


class ConfigurationError(PollcrewError, ValueError):
    """An option or session setting is missing or invalid for the job."""


class MalformedInputError(PollcrewError, ValueError):
    """A manually maintained file cannot be parsed unambiguously."""


class StampReusedError(PollcrewError):
    """A different result is already stored under this run's timestamp."""


class ConcurrentWriteError(PollcrewError):
    """Another job modified a table during this job's write. The failed write is discarded entirely."""


class ValidationFailedError(PollcrewError):
    """The inputs were readable but failed the requested validation."""

"""Exceptions that fail a job. Invalid rows never raise; they get an ``error`` value instead."""

from collections.abc import Sequence


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        super().__init__(f"Required columns are absent: {', '.join(self.columns)}")


class ModelNotFoundError(FileNotFoundError):
    """Raised when scoring is requested but no saved model exists."""

    def __init__(self, path: str):
        super().__init__(f"No saved model at {path}: train first, then score.")


class FlagIntegrityError(ValueError):
    """Raised when a flag column's distinct values are not exactly 0 and 1."""


class SharedFolderError(RuntimeError):
    """Raised when the session has no directory configured for checkpoints and intermediate files."""


class SizeLimitError(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""

"""Custom exceptions that callers can handle separately."""

from __future__ import annotations

from collections.abc import Iterable


class NotFittedError(RuntimeError):
    """Raised when transform, score or save is called on an unfitted stage."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class ConflictingBatchError(ValueError):
    """A batch that is already stored arrived again with other rows."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any ``required`` columns missing from ``columns``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns: {', '.join(missing)}"
        )

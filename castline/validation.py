"""Argument validators that fail fast, before any Spark job runs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

Names = str | Iterable[str] | None


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any columns in ``names`` that are missing from ``df``."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(f"Missing required column: {', '.join(missing_columns)}")


def require_positive_int(name: str, value: object) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive integer, not {value!r}")


def require_between(name: str, value: object, low: float, high: float) -> None:
    if (
        isinstance(value, bool)
        or not isinstance(value, (int, float))
        or not low <= value <= high
    ):
        raise ValueError(f"{name} must be a number from {low} to {high}, not {value!r}")


def require_one_of(name: str, value: object, choices: Iterable[object]) -> None:
    choices = tuple(choices)
    if value not in choices:
        raise ValueError(f"{name} must be one of {choices}, not {value!r}")


def require_bool(name: str, value: object) -> None:
    if not isinstance(value, bool):
        raise ValueError(f"{name} must be True or False, not {value!r}")


def require_non_empty_string(name: str, value: object) -> None:
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"{name} must be a non-empty string, not {value!r}")


def as_names(names: Names) -> tuple[str, ...]:
    """Normalize a single name, an iterable of names or None to a tuple."""
    if not names:
        return ()
    return (names,) if isinstance(names, str) else tuple(names)

"""In-memory table loading and shared helpers for the brute-force reference implementations."""

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache

import pyarrow.parquet as pq

WHITESPACE = " \t\n\x0b\f\r"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cache
    def distinct(self, name):
        return list({repr(row): row for row in self.rows(name)}.values())


def make_key_func(*columns):
    return lambda row: tuple(row[column] for column in columns)


def groups(rows, *columns):
    """Group by ``columns`` and return (key dict, rows) pairs, preserving input order within each group."""
    return [
        (dict(zip(columns, key)), group_rows)
        for key, group_rows in index(rows, *columns).items()
    ]


def index(rows, *columns):
    grouped = defaultdict(list)
    for row in rows:
        grouped[make_key_func(*columns)(row)].append(row)
    return grouped


def get_column_values(rows, column):
    return [row[column] for row in rows]


def add_row_numbers(rows, column, start=1):
    return [{**row, column: row_number} for row_number, row in enumerate(rows, start)]


def _reject_json_constant(constant):
    raise ValueError(constant)


def load_json(text, expected_type):
    """Parse JSON text, returning None if it is malformed or the result is not of ``expected_type``."""
    try:
        document = json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, expected_type) else None


def to_str_or_empty(value):
    return "" if value is None else str(value)


def to_epoch_seconds(timestamp):
    return (timestamp - EPOCH) // timedelta(seconds=1)


def format_epoch(seconds):
    try:
        return (EPOCH + timedelta(seconds=seconds)).replace(tzinfo=None).isoformat(" ")
    except (OverflowError, TypeError):
        return None

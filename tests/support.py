"""Test helpers for comparing results and overriding Spark session configuration."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

from pyspark.sql.functions import col


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples, sorted by their repr."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or ["*"]))),
        key=repr,
    )


def evaluate_column_function(spark, function, values, types="string"):
    """Apply a column function to each value or tuple of values and return the results in input order."""
    fields = [
        f"value{index} {data_type}" for index, data_type in enumerate(types.split())
    ]
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    df = spark.createDataFrame(rows, ", ".join(fields))
    return [
        row["result"]
        for row in collect_rows(
            df.select(function(*map(col, df.columns)).alias("result"))
        )
    ]


def read_files_recursively(directory):
    """Return the contents of every file under a directory, keyed by relative path. Skips checksum files."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def _to_sort_key(value):
    if isinstance(value, datetime):
        return f"{value.timestamp():.6f}"
    if isinstance(value, float):
        return repr(int(value)) if value.is_integer() else f"{value:.5g}"
    return repr(value)


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected, may_be_empty=False):
    """Assert that rows match on the columns of `actual`, ignoring row order. Floats are compared with a tolerance."""
    assert (
        expected or may_be_empty
    ), "nothing is expected, so the comparison would prove nothing"
    columns = list(actual[0]) if actual else []

    def sort_rows(rows):
        return sorted(
            ([row[name] for name in columns] for row in rows),
            key=lambda row: list(map(_to_sort_key, row)),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n  actual: {actual_row}\nexpected: {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, values):
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Force small test datasets through the code paths used for large inputs.
LARGE_INPUT_CONF = {
    "spark.castline.maxBroadcastBytes": "-1",
    "spark.castline.maxEdgesPerTask": "2",
    "spark.castline.maxTextsPerTile": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

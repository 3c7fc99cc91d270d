"""Helpers for building small inputs and comparing results."""

import datetime as dt
import gzip
import itertools
import math
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedmill.operators import skew
from feedmill.session import settings
from feedmill.sources.appended import AppendTable
from feedmill.sources.lines import LINE_SCHEMA
from feedmill.sources.sinks import Outputs
from feedmill.sources.versioned import VersionedTable
from feedmill.sources.warehouse import ADVERTISER_TABLE_SCHEMA, impression_table_schema

START = dt.datetime(2025, 2, 3)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def time_at(**offset):
    """Return ``START`` plus the given ``timedelta`` offset."""
    return START + dt.timedelta(**offset)


def generate_all_strings(alphabet, max_length):
    """Return all strings over ``alphabet`` of length 0 to ``max_length``, inclusive."""
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def create_arrow_table(rows, schema):
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct)), struct


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(*create_arrow_table(rows, schema))


def create_lines_df(spark, lines, file_name="feed.csv"):
    rows = [(7 * i, file_name, START, line) for i, line in enumerate(lines)]
    return create_df(spark, rows, LINE_SCHEMA)


def make_impression(event_time=START, **columns):
    """Build an impression row, with ``landed_at`` defaulting to ``event_time``."""
    return {"event_time": event_time, "landed_at": event_time, **columns}


def create_impressions_df(spark, rows):
    return create_df(spark, rows, impression_table_schema())


def make_csv_line(names, **fields):
    """Build a comma-separated line, leaving unspecified fields empty."""
    return ",".join(str(fields.get(name, "")) for name in names)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text(folder):
    """Return the sorted lines of all part files in a folder."""
    parts = Path(folder).glob("part-*")
    return sorted(
        line for part in parts for line in part.read_text("utf-8").split("\n")[:-1]
    )


def read_gzipped(folder):
    """Return the sorted lines of a folder's part files, all of which must be gzipped."""
    contents = (
        gzip.decompress(part.read_bytes()) for part in Path(folder).glob("part-*")
    )
    return sorted(
        line for data in contents for line in data.decode("utf-8").split("\n")[:-1]
    )


def write_warehouse(folder, tables):
    schemas = {
        "impressions": impression_table_schema(),
        "advertisers": ADVERTISER_TABLE_SCHEMA,
    }
    for name, rows in tables.items():
        table, _ = create_arrow_table(rows, schemas.get(name, LINE_SCHEMA))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_outputs(folder, destination="table"):
    table_name = f"test_{uuid.uuid4().hex}"
    return Outputs(
        destination, str(folder / "files"), table_name, str(folder / "table")
    )


def sort_rows(rows):
    """Return rows as sorted tuples, with nulls first and floats used only as tiebreakers."""

    def sort_key(row):
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, value) if value is not None else ("",)
            for value in values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(result, *columns):
    return sort_rows((result.select(*columns) if columns else result).collect())


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, list(enumerate(values)), f"no int, value {data_type}")
    results = dict(df.select("no", column_fn(df.value)).collect())
    return [results[i] for i in range(len(values))]


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result, data_dir, sql):
    with connect(data_dir) as connection:
        reference = connection.sql(sql)
        columns = reference.columns
        expected = sort_rows(reference.fetchall())
    actual = rows_of(result)
    assert result.columns == columns
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def assert_near_expected(counts, expected):
    """Assert that random counts are within about seven standard deviations of their means."""
    assert set(counts) <= set(expected)
    for value, mean in expected.items():
        assert abs(counts.get(value, 0) - mean) <= 7 * math.sqrt(mean) + 7


@contextmanager
def as_if_large(spark):
    """Simulate large inputs: disable auto-broadcast and detect hot keys by row share alone."""
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.multiple(skew, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=2),
    ):
        yield


@contextmanager
def stopping_at_commit(number=1):
    """Simulate a crash at the nth commit, after its data is written but before it is published."""
    commit_counter = itertools.count(1)

    def patch_publish(table_cls):
        original_publish = table_cls.publish

        def crash_or_publish(table, *args, **kwargs):
            if next(commit_counter) == number:
                raise SimulatedCrash
            original_publish(table, *args, **kwargs)

        return patch.object(table_cls, "publish", crash_or_publish)

    with patch_publish(VersionedTable), patch_publish(AppendTable), pytest.raises(
        SimulatedCrash
    ):
        yield


@contextmanager
def started_together(request, parameter, check):
    """Run ``check`` concurrently for each value of ``parameter`` in the module's selected tests.

    End-to-end plans mostly wait on small Spark jobs, so they run in a thread pool. Yields futures
    keyed by parameter value, from which each test retrieves its own result.
    """
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and parameter in item.fixturenames
    )
    values = dict.fromkeys(params[parameter] for params in test_params)
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {value: pool.submit(check, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing ``accumulator`` each time a row is read."""
    count_read = udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()
    return df.where(count_read())


def get_executed_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def largest_task_share(spark, build_df):
    """Return the fraction of rows in the largest output partition, using 32 shuffle partitions."""
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        partition_ids = (
            build_df()
            .withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)

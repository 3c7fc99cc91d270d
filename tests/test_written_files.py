"""What the plans leave in their folders, as opposed to the rows that they return."""

import json
import threading
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from feedmill.jobs.ingest import parse_typed
from feedmill.models import devices, prices
from feedmill.plans import (
    conversion,
    enrichment,
    estimates,
    loading,
    maintenance,
    primitives,
    quality,
    scratch,
    streams,
    synthetic,
)
from feedmill.plans.common_sql import (
    IS_COMPLETED_FILE,
    QUOTED_FIELDS,
    parse_catalogue_sql,
    lines_with_fields,
    try_cast_integer,
    typed_feed,
)
from feedmill.sources.schemas import parse_schema
from feedmill.sources.sinks import to_csv_lines, read_jsonl
from feedmill.sources.warehouse import read_raw
from tests.support import query, read_gzipped, read_text, rows_of, started_together


def make_lines_check(lines_of):
    def check(spark, result, folder, data_dir):
        assert (
            [(line,) for line in read_text(folder / "out")]
            == rows_of(lines_of(result))
            != []
        )

    return check


def make_records_check(subfolder, *beside):
    def check(spark, result, folder, data_dir):
        written = read_jsonl(spark, str(folder / subfolder), result.schema)
        assert rows_of(written) == rows_of(result) != []
        assert all(read_gzipped(folder / "out" / name) for name in beside)

    return check


def make_rejects_check(*statements, subfolder="quarantine"):
    def check(spark, result, folder, data_dir):
        rejects = spark.read.parquet(str(folder / subfolder)).dropna(subset=["reason"])
        expected = sorted(
            row for statement in statements for row in query(data_dir, statement)
        )
        assert rows_of(rejects, "line_id", "file_name", "line") == expected != []

    return check


def rejected_lines_sql(table, good_lines, where="true"):
    good = f"line_id IN (SELECT line_id FROM {good_lines})"
    return f"SELECT line_id, file_name, line FROM {table} WHERE {where} AND NOT {good}"


def rejected_quoted_lines_sql(table, condition):
    return rejected_lines_sql(table, lines_with_fields(table, condition, QUOTED_FIELDS))


def make_report_check(name, measure):
    def check(spark, result, folder, data_dir):
        report = json.loads((folder / "model" / "held_out.json").read_text())
        assert report == {name: pytest.approx(measure(result))} and report[name] > 0

    return check


SMALL_FEED_TABLE = "small_impression_lines"
CHECKS = {
    conversion.redelimit: make_lines_check(lambda rows: rows.select("line")),
    conversion.union_all: make_lines_check(lambda rows: rows.select("record")),
    primitives.write_csv: make_lines_check(lambda rows: rows),
    synthetic.generate_advertisers: make_lines_check(
        lambda rows: to_csv_lines(rows.drop("row_id"), False)
    ),
    enrichment.lookup_positional: make_records_check("out"),
    enrichment.enrich_employees: make_records_check(
        "out/joined", "department_header", "departments", "employees"
    ),
    loading.apply_schema: make_rejects_check(
        rejected_lines_sql(SMALL_FEED_TABLE, typed_feed("len(f) <= 29"))
    ),
    loading.conform_columns: make_rejects_check(
        rejected_quoted_lines_sql("impression_lines", "len(f) = 53"),
        rejected_quoted_lines_sql(SMALL_FEED_TABLE, "len(f) = 29"),
    ),
    enrichment.enrich_quoted_feed: make_rejects_check(
        rejected_quoted_lines_sql(SMALL_FEED_TABLE, "len(f) BETWEEN 12 AND 29"),
        rejected_quoted_lines_sql("country_lines", "len(f) <= 5"),
        rejected_quoted_lines_sql("advertiser_lines", "len(f) <= 4"),
    ),
    conversion.explode_catalogue: make_rejects_check(
        rejected_lines_sql("catalogue_lines", parse_catalogue_sql())
    ),
    maintenance.merge_impression_feed: make_rejects_check(
        rejected_lines_sql(SMALL_FEED_TABLE, typed_feed("len(f) = 29 AND f[29] <> ''"))
    ),
    maintenance.upsert_advertisers: make_rejects_check(
        rejected_quoted_lines_sql(
            "advertiser_lines", f"len(f) = 4 AND {try_cast_integer('f[1]')} IS NOT NULL"
        )
    ),
    streams.stream_ingest: make_rejects_check(
        rejected_lines_sql(
            "impression_lines",
            lines_with_fields("impression_lines", "len(f) <= 53"),
            IS_COMPLETED_FILE,
        ),
        subfolder="rejects",
    ),
    estimates.predict_device_category: make_report_check("accuracy", devices.accuracy),
    estimates.predict_reserve_price: make_report_check("log_error", prices.log_error),
}


@pytest.fixture(scope="module")
def inspections(request, spark, sample_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("written")
    current = threading.local()

    def inspect(plan):
        current.folder = root / plan.__name__
        CHECKS[plan](spark, plan(spark, sample_dir), current.folder, sample_dir)

    with (
        patch.object(scratch, "new_folder", lambda *_: str(current.folder)),
        started_together(request, "plan", inspect) as futures,
    ):
        for future in futures.values():
            future.exception()
    return futures


@pytest.mark.parametrize("plan", CHECKS, ids=lambda plan: plan.__name__)
def test_the_plan_writes_what_it_should(inspections, plan):
    inspections[plan].result()


def test_a_load_with_the_proposed_schema_rejects_only_what_was_foretold(
    spark, sample_dir
):
    proposal = quality.propose_schema(spark, sample_dir).orderBy("field_no").collect()
    assert {field.name: field.type for field in proposal}["country_id"] == "STRING"
    schema = parse_schema(json.dumps([field.asDict() for field in proposal]))
    loaded = parse_typed(read_raw(spark, sample_dir, SMALL_FEED_TABLE), schema)
    misfits = loaded.filter(~col("reason").isin("malformed", "too_long"))
    reasons = Counter(reason for (reason,) in rows_of(misfits, "reason"))
    foretold = Counter({f"bad_{field.name}": field.misfits for field in proposal})
    assert reasons and reasons <= foretold

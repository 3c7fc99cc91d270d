"""Plans that each run one primitive operation, for inspecting job steps in isolation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    when,
)

from feedmill.feeds import (
    filter_keyed_impressions,
    parse_catalogue,
    parse_raw_records,
    parse_source_lines,
)
from feedmill.functions import delimited, text
from feedmill.functions.values import parse_digits
from feedmill.jobs import enrich, ingest, staff
from feedmill.jobs.advertisers import get_current_advertisers
from feedmill.layouts import (
    ADVERTISER_ATTRIBUTES,
    ADVERTISER_FIELDS,
    CATALOGUE_ARRAYS,
    CATALOGUE_VALUES,
    DEPARTMENT_FIELDS,
    EMPLOYEE_FIELDS,
    IMPRESSION_FIELDS,
    SOURCE_FIELDS,
)
from feedmill.operators import grouping, ordering, records
from feedmill.operators.lookups import OnMiss, lookup
from feedmill.plans.scratch import ScratchDir
from feedmill.sources import lines, sinks
from feedmill.sources.schemas import parse_schema
from feedmill.sources.warehouse import (
    read_advertisers,
    read_impressions,
    read_raw,
    table_path,
)


def read_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue line's scalar values and array sizes, or its rejection reason."""
    parsed = parse_catalogue(read_raw(spark, data_dir, "catalogue_lines"))
    record = when(col("reason").isNull(), col("record"))
    return parsed.select(
        "line_id",
        "reason",
        *(record[key].alias(key) for key in CATALOGUE_VALUES),
        *(array_size(record[key]).alias(key.lower()) for key in CATALOGUE_ARRAYS),
    )


def from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag employee lines that match an in-memory header record."""
    employees = read_raw(spark, data_dir, "employee_lines").select(
        "line_id", delimited.extract_fields("line").alias("fields")
    )
    header = lines.create_fields_df(spark, [EMPLOYEE_FIELDS])
    return lookup(employees, header, "fields", found="is_header").drop("fields")


def write_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text lines to text files and read them back."""
    output_dir = ScratchDir(spark, "write_text").path("out")
    sinks.write_text(read_raw(spark, data_dir, "text_lines"), output_dir)
    return spark.read.text(output_dir).toDF("line")


def write_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the advertiser table as JSON Lines and read it back."""
    advertisers = read_advertisers(spark, data_dir)
    output_dir = ScratchDir(spark, "write_jsonl").path("out")
    sinks.write_jsonl(advertisers, output_dir)
    return sinks.read_jsonl(spark, output_dir, advertisers.schema)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the advertiser table as CSV and return the serialized lines."""
    advertisers = read_advertisers(spark, data_dir)
    sinks.write_csv(advertisers, ScratchDir(spark, "write_csv").path("out"))
    return sinks.to_csv_lines(advertisers)


def write_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run impression enrichment and count the records and distinct keys in each stage's output."""
    scratch = ScratchDir(spark, "write_stages")
    sources = [table_path(data_dir, f"{kind}_lines") for kind in enrich.INPUT_KINDS]
    enrich.enrich_impressions(
        spark, *sources, scratch.outputs(), scratch.quarantine, scratch.path("stages")
    )
    stage_counts = (
        sinks.read_jsonl(spark, scratch.path(f"stages/{stage}"), "key string").select(
            lit(stage).alias("stage"),
            count("*").alias("records"),
            count_distinct("key").alias("keys"),
        )
        for stage in enrich.STAGES
    )
    return reduce(DataFrame.unionByName, stage_counts)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the advertiser table twice to show that appending does not deduplicate."""
    scratch = ScratchDir(spark, "append_table")
    source = table_path(data_dir, "advertiser_lines")
    outputs = scratch.outputs()
    for _ in range(2):
        ingest.load_advertisers(spark, source, outputs, scratch.quarantine)
    return spark.table(outputs.table)


def route_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load advertisers into both the file and table sinks and return the contents of each."""
    scratch = ScratchDir(spark, "route_output")
    source = table_path(data_dir, "advertiser_lines")
    outputs = scratch.outputs("both")
    ingest.load_advertisers(spark, source, outputs, scratch.quarantine)
    table_df = spark.table(outputs.table)
    file_df = sinks.read_jsonl(spark, outputs.folder, table_df.schema)
    return table_df.withColumn("destination", lit("table")).unionByName(
        file_df.withColumn("destination", lit("file"))
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split advertiser lines on every comma and return one row per field."""
    advertisers = read_raw(spark, data_dir, "advertiser_lines")
    return _explode_fields(advertisers, delimited.split_fields("line"))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from employee lines by regex and return one row per field."""
    employees = read_raw(spark, data_dir, "employee_lines")
    return _explode_fields(employees, delimited.extract_fields("line"))


def _explode_fields(df: DataFrame, fields: Column) -> DataFrame:
    exploded = df.select("line_id", posexplode(fields).alias("field_no", "value"))
    return exploded.withColumn("field_no", col("field_no") + 1)


def name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse advertiser lines into prefixed columns, dropping lines with too many fields."""
    advertisers = read_raw(spark, data_dir, "advertiser_lines")
    parsed = records.accepted(parse_source_lines(advertisers, "advertiser"))
    return parsed.select(
        "line_id", *records.name_fields(ADVERTISER_FIELDS, "advertiser_")
    )


def typed_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each employee's id, name and department, dropping lines that do not match the schema."""
    schema = parse_schema("emp_id:INTEGER, emp_name:STRING, emp_dept:INTEGER")
    employees = read_raw(spark, data_dir, "employee_lines")
    parsed = records.parse_lines(
        employees, delimited.extract_fields, at_least=len(schema)
    )
    return records.accepted(records.type_fields(parsed, schema)).select(
        "line_id", "record.*"
    )


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id columns of the raw impressions, keyed by country."""
    impressions = filter_keyed_impressions(
        read_raw(spark, data_dir, "impression_lines")
    )
    impression_id = delimited.extract_field(
        "line", IMPRESSION_FIELDS.index("impressionid")
    )
    key_cols = ["advertiserid", "countryid"]
    ids = impressions.select("line_id", *key_cols, impression_id.alias("impressionid"))
    return records.key_by(ids, "countryid")


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the emoji and array columns from the catalogue."""
    return _read_catalogue(spark, data_dir).drop("emoji", *CATALOGUE_ARRAYS)


def join_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the catalogue's array columns to comma-separated strings."""
    joined_cols = (
        delimited.join_items(key).alias(key.lower()) for key in CATALOGUE_ARRAYS
    )
    return _read_catalogue(spark, data_dir).select("line_id", *joined_cols)


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_catalogue(read_raw(spark, data_dir, "catalogue_lines"))
    return records.accepted(parsed).select("line_id", "record.*")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive row index to the text lines, in file order."""
    indexed = ordering.row_index(read_raw(spark, data_dir, "text_lines"), ["line_id"])
    return indexed.select("row_index", "line_id", "line")


def skip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip the first catalogue line, preserving the original row indexes."""
    remaining = ordering.skip_rows(
        read_raw(spark, data_dir, "catalogue_lines"), ["line_id"], 1
    )
    return remaining.select("row_index", "line_id", "line")


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalogue line a sequential id, zero-padded to at least three digits."""
    indexed = ordering.row_index(
        read_raw(spark, data_dir, "catalogue_lines"), ["line_id"]
    )
    return indexed.select("line_id", text.zero_pad("row_index").alias("id"))


def unique_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded row for each advertiser id."""
    return get_current_advertisers(read_advertisers(spark, data_dir))


def lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw impression's country fields, returning null when unmatched."""
    return _lookup_dimension(spark, data_dir, "country", OnMiss.NULL)


def lookup_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw impression's advertiser fields, defaulting to '' when unmatched."""
    return _lookup_dimension(spark, data_dir, "advertiser", OnMiss.BLANK)


def _lookup_dimension(
    spark: SparkSession, data_dir: str, kind: str, on_miss: OnMiss
) -> DataFrame:
    fields = SOURCE_FIELDS[kind]
    impressions = filter_keyed_impressions(
        read_raw(spark, data_dir, "impression_lines")
    )
    facts = impressions.select("line_id", col(fields[0]).alias("raw_key"))
    parsed = parse_raw_records(read_raw(spark, data_dir, f"{kind}_lines"), kind)
    dimension = parsed.select("line_id", *fields)
    return lookup(
        facts, dimension, "raw_key", fields[0], latest_by="line_id", on_miss=on_miss
    )


def lookup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up employee departments, first quarantining unmatched rows that would raise an error."""
    parsed_departments = staff.parse_departments(
        read_raw(spark, data_dir, "department_lines")
    )
    departments = records.accepted(parsed_departments).select(
        "line_id", *records.name_fields(DEPARTMENT_FIELDS[:2])
    )
    parsed_employees = staff.parse_employees(
        read_raw(spark, data_dir, "employee_lines")
    )
    with_join_key = parsed_employees.withColumn(
        "dept_id", records.field_at(EMPLOYEE_FIELDS.index("emp_dept"))
    )
    with_match_flag = lookup(
        with_join_key, departments.select("dept_id"), "dept_id", found="is_listed"
    )
    with_reject_reason = records.reject(
        with_match_flag, when(~col("is_listed"), "unknown_department")
    )
    valid_employees = ScratchDir(spark, "lookup_strict").quarantine.screen(
        with_reject_reason
    )
    facts = valid_employees.select("line_id", "dept_id")
    return lookup(
        facts, departments, "dept_id", latest_by="line_id", on_miss=OnMiss.FAIL
    )


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee lines and sum integer salaries per country."""
    employees = records.accepted(
        staff.parse_employees(read_raw(spark, data_dir, "employee_lines"))
    )
    amounts = employees.select(*records.name_fields(EMPLOYEE_FIELDS)).withColumns(
        {"lines": lit(1), "salaries": parse_digits(col("emp_salary"), max_digits=9)}
    )
    return grouping.sum_by_key(amounts, ["emp_country"], ["lines", "salaries"])


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the text lines into one row per word."""
    word = text.explode_words("line").alias("word")
    return read_raw(spark, data_dir, "text_lines").select("line_id", word)


def format_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each site's impression count as a ``site: impressions`` line."""
    sites = read_impressions(spark, data_dir).select("site_domain").dropna()
    line = text.format_pair("site_domain", "count").alias("line")
    return sites.groupBy("site_domain").count().select(line)


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-ASCII characters from each text line."""
    ascii_line = text.strip_non_ascii("line").alias("line")
    return read_raw(spark, data_dir, "text_lines").select("line_id", ascii_line)


def join_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each advertiser row as an unquoted comma-separated line."""
    line = delimited.join_fields(map(col, ("advertiser_id", *ADVERTISER_ATTRIBUTES)))
    return read_advertisers(spark, data_dir).select("row_id", line.alias("line"))

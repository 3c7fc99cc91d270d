"""Join employee and department files, treating an unknown department as an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, size, when

from feedmill.functions.delimited import extract_fields, join_items
from feedmill.layouts import DEPARTMENT_FIELDS, EMPLOYEE_FIELDS
from feedmill.operators.lookups import lookup
from feedmill.operators.records import (
    accepted,
    column,
    explode_fields,
    field_at,
    key_by,
    name_fields,
    parse_lines,
    reject,
)
from feedmill.sources.lines import create_fields_df, line_order, read_lines
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.sinks import read_jsonl, write_jsonl, write_stages, write_text

_DEPARTMENT_POSITION = EMPLOYEE_FIELDS.index("emp_dept")


def parse_departments(lines: DataFrame) -> DataFrame:
    """Parse department lines. A valid line has an id and no more fields than the layout defines."""
    return parse_lines(lines, extract_fields, 1, len(DEPARTMENT_FIELDS))


def parse_employees(
    lines: DataFrame, at_least: int = _DEPARTMENT_POSITION + 1
) -> DataFrame:
    """Parse employee lines. By default, a valid line must include the department field."""
    return parse_lines(lines, extract_fields, at_least, len(EMPLOYEE_FIELDS))


def enrich_employees(
    spark: SparkSession,
    employee_source: str,
    department_source: str,
    folder: str,
    quarantine: Quarantine,
    name_separator: str = "_",
) -> DataFrame:
    """Join each employee to the latest record for their department and return the result.

    The result is written to ``joined`` under ``folder``, alongside the gzipped department header
    and keyed inputs. Employees with no matching department are rejected like any invalid line.
    """
    emp_prefix = f"emp{name_separator}"
    dept_prefix = f"dept{name_separator}"
    department_lines = quarantine.screen(
        parse_departments(read_lines(spark, department_source))
    )
    departments = department_lines.select(
        line_order(department_lines), *name_fields(DEPARTMENT_FIELDS, dept_prefix)
    )
    employees = parse_employees(read_lines(spark, employee_source))
    employee_cols = name_fields(EMPLOYEE_FIELDS, emp_prefix)
    joined = quarantine.screen(
        _join_departments(employees, departments, f"{dept_prefix}dept_id")
    ).select(
        *employee_cols, *(column(dept_prefix + name) for name in DEPARTMENT_FIELDS)
    )
    stages = {
        "department_header": create_fields_df(spark, [DEPARTMENT_FIELDS]),
        "departments": key_by(departments.drop("line_order"), f"{dept_prefix}dept_id"),
        "employees": key_by(
            accepted(employees).select(*employee_cols), f"{emp_prefix}emp_dept"
        ),
    }
    write_stages(spark, stages, folder)
    write_jsonl(joined, f"{folder}/joined")
    return read_jsonl(spark, f"{folder}/joined", joined.schema)


def lookup_positional(
    spark: SparkSession,
    employee_source: str,
    department_source: str,
    folder: str,
    quarantine: Quarantine,
) -> DataFrame:
    """Append the department's fields to each employee's, with no maximum field count for either."""
    departments = accepted(
        parse_lines(read_lines(spark, department_source), extract_fields, 1)
    )
    keyed_departments = departments.select(
        line_order(departments),
        field_at(0).alias("dept_key"),
        col("fields").alias("department_fields"),
    )
    employees = parse_lines(
        read_lines(spark, employee_source),
        extract_fields,
        at_least=_DEPARTMENT_POSITION + 1,
    )
    joined = quarantine.screen(
        _join_departments(employees, keyed_departments, "dept_key")
    ).select("line_id", "dept_key", *_as_record(concat("fields", "department_fields")))
    write_jsonl(joined, folder)
    return joined


def add_header(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Write the employee header and all parsed lines as unordered, pipe-delimited records."""
    header = create_fields_df(spark, [EMPLOYEE_FIELDS]).withColumn(
        "origin", lit("header")
    )
    data = read_lines(spark, source).select(
        extract_fields("line").alias("fields"), lit("data").alias("origin")
    )
    combined = header.unionByName(data).select("origin", *_as_record(col("fields")))
    write_text(combined.withColumnRenamed("record", "line"), folder)
    return combined


def explode_employee_fields(lines: DataFrame) -> DataFrame:
    """Unpivot valid employee lines into one ``(line_id, field, value)`` row per field."""
    employees = accepted(parse_employees(lines, at_least=1)).select(
        "line_id", *name_fields(EMPLOYEE_FIELDS)
    )
    return explode_fields(employees, ["line_id"])


def _join_departments(
    employees: DataFrame, departments: DataFrame, join_key: str
) -> DataFrame:
    keyed = employees.withColumn("dept_key", field_at(_DEPARTMENT_POSITION))
    joined = lookup(
        keyed, departments, "dept_key", join_key, latest_by="line_order", found="found"
    )
    return reject(joined, when(~col("found"), "unknown_department"))


def _as_record(fields: Column) -> list[Column]:
    return [size(fields).alias("field_count"), join_items(fields, "|").alias("record")]

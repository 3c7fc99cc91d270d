"""Headcount and payroll per department, computed from the raw staff files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from feedmill.functions.values import parse_digits
from feedmill.jobs.staff import parse_departments, parse_employees
from feedmill.layouts import DEPARTMENT_FIELDS, EMPLOYEE_FIELDS
from feedmill.operators.lookups import unique_by_key
from feedmill.operators.ordering import values_at_ranks
from feedmill.operators.records import accepted, name_fields
from feedmill.workspace import materialize

_MAX_SALARY_DIGITS = 9
_MIDDLE_RANKS = {
    "lower_middle": lambda size: size / 2,
    "upper_middle": lambda size: (size + 1) / 2,
}


def department_payroll(
    employee_lines: DataFrame, department_lines: DataFrame
) -> DataFrame:
    """Return each department's headcount, payroll, exact median salary and top earner.

    Employees and departments are deduplicated by id, keeping the latest line. Salaries that are
    not whole numbers are ignored, but those employees are still included in the headcount.
    """
    departments = (
        accepted(parse_departments(department_lines))
        .select("line_id", *name_fields(DEPARTMENT_FIELDS[:2]))
        .transform(unique_by_key, ["dept_id"], "line_id")
    )
    salary = col("salary")
    employees = materialize(
        accepted(parse_employees(employee_lines, at_least=len(EMPLOYEE_FIELDS)))
        .select("line_id", *name_fields(EMPLOYEE_FIELDS))
        .select(
            "line_id",
            "emp_id",
            col("emp_dept").alias("dept_id"),
            parse_digits(col("emp_salary"), _MAX_SALARY_DIGITS).alias("salary"),
        )
        .transform(unique_by_key, ["emp_id"], "line_id")
    )
    top_earner = F.min(when(salary.isNotNull(), struct(-salary, "emp_id")))
    totals = employees.groupBy("dept_id").agg(
        count("*").alias("headcount"),
        F.sum(salary).alias("payroll"),
        top_earner["emp_id"].alias("top_earner_id"),
    )
    median_bounds = values_at_ranks(employees, ["dept_id"], "salary", _MIDDLE_RANKS)
    return (
        departments.join(totals, "dept_id", "left")
        .join(median_bounds, "dept_id", "left")
        .select(
            "dept_id",
            "dept_name",
            coalesce("headcount", lit(0)).alias("headcount"),
            "payroll",
            ((col("lower_middle") + col("upper_middle")) / 2).alias("median_salary"),
            "top_earner_id",
        )
    )

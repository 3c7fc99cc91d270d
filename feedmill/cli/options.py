"""Command-line options, generated from job signatures so the two stay in sync."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from feedmill import __version__
from feedmill.plans.registry import Plan, all_plans
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.sinks import DESTINATIONS, Outputs

Job = Callable[..., object]

HELP = {
    "source": "lines to read: a text file, a folder, a glob or a line table ending in .parquet",
    "pattern": "read only the files whose names match this shell pattern",
    "folder": "where the job writes",
    "table": "name of the catalog table",
    "table_location": "where the table's files go if it has to be created",
    "table_folder": "folder of the stored table",
    "quarantine_folder": "where rejected lines go, with their reasons",
    "impressions": "Parquet path of typed impressions",
    "advertisers": "Parquet path of advertiser loads",
    "schema": "a 'name:TYPE, ...' list or the path of a JSON schema file",
    "quoted": "read the lines as quoted CSV",
    "every": "keep running at this interval, such as '1 minute'; by default stop when done",
    "data_dir": "warehouse folder that holds one <name>.parquet per table",
    "plan": "one of the names that the command 'plans' lists",
    "kind": "what the lines hold",
    "destination": "append to the folder, the table or both",
    "stage_folder": "also write each intermediate result here, as gzipped JSON lines",
    "landed_before": "leave files that landed at or after this UTC time for a later run",
    "stem": "what each archive name starts with",
    "limit": "stop after this many lines",
    "skip": "leave out this many leading lines",
    "separator": "what replaces each comma",
    "row_count": "how many rows to make",
    "seed": "equal seeds give equal rows",
    "day": "the event day, as YYYY-MM-DD",
    "before": "the first landing day to leave out, as YYYY-MM-DD",
    "checkpoint": "where the stream records its progress",
    "seconds": "length of a window",
    "gap_seconds": "a longer pause starts a new visit",
    "batch_bytes": "work off a backlog in batches of about this many bytes",
    "fields": "the impression lines' fields, separated by commas; by default the full feed's 53",
    "keep_line_id": "put the id of each record's line in front",
    "name_separator": "what stands between a column's prefix and its name",
    "max_rows": "the most rows that a file may hold",
    "count_folder": "where the counts of closed windows go",
    "late_folder": "where late rows go",
    "target": "the field to learn",
    "model_folder": "folder of the saved model",
    "count": "how many audiences to form",
    "names": "the fields' names, separated by commas",
}


def build_parser(
    program: str, commands: Mapping[str, Job], help_texts: Mapping[str, str]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for each job's parameters."""
    parser = argparse.ArgumentParser(prog=program)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in commands.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_parameters(job):
            _add_options(subparser, parameter, help_texts)
    return parser


def job_arguments(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from parsed options, leaving any SparkSession as None."""

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return None
        if parameter.annotation is Outputs:
            output_args = options.folder, options.table, options.table_location
            return Outputs(options.destination, *output_args)
        if parameter.annotation is Quarantine:
            return Quarantine(options.quarantine_folder, options.strict)
        return getattr(options, parameter.name)

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_parameters(job)
    }


def _get_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())


def _add_options(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    help_texts: Mapping[str, str],
) -> None:
    def add_option(name: str, **kwargs: Any) -> None:
        if "help" not in kwargs:
            kwargs["help"] = help_texts["source" if name.endswith("_source") else name]
        if kwargs.get("default") and not isinstance(kwargs["default"], tuple):
            kwargs["help"] += " (default: %(default)s)"
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)

    annotation = parameter.annotation
    if annotation is SparkSession:
        add_option(
            "conf",
            action="append",
            default=[],
            type=_parse_spark_conf,
            help="a Spark setting, KEY=VALUE",
        )
    elif annotation is Outputs:
        add_option("destination", choices=DESTINATIONS, default="file")
        for name in ("folder", "table", "table_location"):
            add_option(name)
    elif annotation is Quarantine:
        add_option("quarantine_folder", required=True)
        add_option(
            "strict", action="store_true", help="load nothing if any line is rejected"
        )
    elif annotation is bool:
        add_option(parameter.name, action="store_true")
    elif parameter.default is parameter.empty:
        add_option(parameter.name, required=True, **_argparse_type_kwargs(annotation))
    else:
        add_option(
            parameter.name,
            default=parameter.default,
            **_argparse_type_kwargs(annotation),
        )


def _argparse_type_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the argparse ``type`` or ``choices`` keyword argument for a type annotation."""
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"type": lambda text: tuple(map(str.strip, text.split(",")))}
    if isinstance(annotation, UnionType):
        annotation, _ = get_args(annotation)
    converters = {
        dt.date: dt.date.fromisoformat,
        dt.datetime: dt.datetime.fromisoformat,
        Plan: _resolve_plan,
    }
    return {"type": converters.get(annotation, annotation)}


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _resolve_plan(name: str) -> Plan:
    plans = all_plans()
    if name not in plans:
        raise argparse.ArgumentTypeError(
            f"unknown plan {name!r}; the command 'plans' lists them"
        )
    return plans[name]

"""Command-line interface. Run ``feedmill <command> --help`` for details on each job."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException

from feedmill.cli.commands import COMMANDS
from feedmill.cli.options import HELP, Job, build_parser, job_arguments
from feedmill.session import build_session

# Report an invalid path, schema or input line with an error message instead of a stack trace.
_USER_ERRORS = (AnalysisException, FileExistsError, FileNotFoundError, ValueError)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the feedmill CLI."""
    run_command("feedmill", COMMANDS, HELP, argv)


def run_command(
    program: str,
    commands: Mapping[str, Job],
    help_texts: Mapping[str, str],
    argv: Sequence[str] | None,
) -> None:
    """Parse ``argv`` and run the selected command. Invalid options fail before Spark starts."""
    parser = build_parser(program, commands, help_texts)
    options = parser.parse_args(argv)
    job = commands[options.command]
    try:
        job_kwargs = job_arguments(job, options)
    except ValueError as error:
        parser.error(str(error))

    if "spark" in job_kwargs:
        job_kwargs["spark"] = build_session(
            f"{program} {options.command}", dict(options.conf)
        )
    try:
        job(**job_kwargs)
    except _USER_ERRORS as error:
        sys.exit(f"{program}: {error}")

"""Command-line interface. Each subcommand is a function in `commands` whose signature defines its options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame

from quillgauge.cli.commands import COMMANDS, OPTION_HELP
from quillgauge.jobs.outcome import Outcome
from quillgauge.session import get_session
from quillgauge.sources.files import get_failed_file


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report and the first rows of its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    n_rows = options.pop("show")
    try:
        _print_result(command(get_session(options.pop("master")), **options), n_rows)
    except (ValueError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    except (Py4JJavaError, PySparkException) as error:
        if not (failed_file := get_failed_file(error)):
            raise
        print(
            f"error: {failed_file} is damaged, or has another header than the files beside it",
            file=sys.stderr,
        )
        return 2
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quillgauge", description="Book review analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default that of spark-submit, else all local cores",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        help="how many result rows to print (default: 40)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        kwargs = _get_argument_kwargs(parameter.annotation) | {
            "help": OPTION_HELP[parameter.name]
        }
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default:
            kwargs |= {
                "default": parameter.default,
                "help": f"{kwargs['help']} (default: {parameter.default})",
            }
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if type(None) in get_args(annotation):
        annotation, _ = get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is list:
        return {"nargs": "+"}
    if annotation == str | int:
        return {"type": lambda value: int(value) if value.isdecimal() else value}
    return {"type": annotation}


def _print_result(result: Outcome | DataFrame, n_rows: int) -> None:
    job_result = result if isinstance(result, Outcome) else Outcome(result)
    if job_result.report:
        print(json.dumps(job_result.report, indent=2, ensure_ascii=False))
    if n_rows:
        # Disable truncation for paths, which often differ only in their suffix.
        job_result.table.show(
            n_rows, truncate="path" not in job_result.table.columns and 80
        )

"""Run a job and print or save its result."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from bazaarlens.plans import (
    baseline,
    checkout,
    features,
    ingestion,
    models,
    preparation,
    publishing,
    quality,
    reports,
    streams,
)
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.session import create_session
from bazaarlens.sources.reports import write_report
from bazaarlens.sources.tables import write_table

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingestion,
    quality,
    reports,
    publishing,
    features,
    preparation,
    models,
    baseline,
    checkout,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _iter_options(target: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each optional parameter of a job or settings class."""
    hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.default is not parameter.empty:
            arg_type, *_ = typing.get_args(hints[name]) or [hints[name]]
            yield name, arg_type, parameter.default


def _add_options(parser, target: Callable) -> None:
    for name, arg_type, default in _iter_options(target):
        if dataclasses.is_dataclass(arg_type):
            _add_options(
                parser.add_argument_group(name, inspect.getdoc(arg_type)), arg_type
            )
            continue
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(
            "--" + name.replace("_", "-"), default=default, help=help_text, **kwargs
        )


def _read_options(args: argparse.Namespace, target: Callable) -> dict[str, object]:
    return {
        name: (
            arg_type(**_read_options(args, arg_type))
            if dataclasses.is_dataclass(arg_type)
            else getattr(args, name)
        )
        for name, arg_type, _ in _iter_options(target)
    }


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each optional job parameter."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "input", help="folder of tables; for streams also kafka://host:port/topic"
    )
    common.add_argument(
        "--save", metavar="DIR", help="write the whole result to DIR/<job>"
    )
    common.add_argument(
        "--format", choices=["csv", "parquet"], default="csv", help="for --save"
    )
    common.add_argument(
        "--show", type=int, default=100, metavar="N", help="rows to print"
    )
    common.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )

    parser = argparse.ArgumentParser(prog="bazaarlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
    return parser


def _save_result(df: DataFrame, output_dir: str, name: str, file_format: str) -> None:
    if file_format == "csv":
        json_columns = {
            column: to_json(column) for column, dtype in df.dtypes if "<" in dtype
        }
        write_report(df.withColumns(json_columns), output_dir, name)
    else:
        write_table(df, filesystem.join(output_dir, name))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job on ``spark`` and save or print its result."""
    job = args.function
    result_df = job(spark, args.input, **_read_options(args, job))
    if args.save:
        _save_result(result_df, args.save, args.job, args.format)
    else:
        result_df.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line and run the job in its own Spark session. Exceptions propagate."""
    parser = build_parser(offered)
    args = parser.parse_args(argv)
    if args.save and args.save == getattr(args, "output_dir", None):
        parser.error(
            "--save must differ from --output-dir, which the result is read from"
        )
    with create_session(f"bazaarlens {args.job}", dict(args.conf)) as spark:
        run(spark, args)

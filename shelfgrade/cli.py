"""Run any job from the command line: ``python -m shelfgrade JOB INPUT_ROOT [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from shelfgrade import plans, streaming
from shelfgrade.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions whose first parameters are ``spark`` and ``input_root``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_root"]
    }


def discover_jobs() -> Jobs:
    """Find all jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one flag per optional job parameter."""
    parser = argparse.ArgumentParser(prog="shelfgrade", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_root", help="the folder that holds the archive's tables or files"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            flag = f"--{parameter.name.replace('_', '-')}"
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            subparser.add_argument(
                flag, **kwargs, default=parameter.default, help="default: %(default)s"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            action="append",
            default=[],
            help="set a Spark option",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfgrade").setLevel(logging.INFO)
    result_df = job(build_session(spark_conf), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()

"""The command line: every job is a command, and its parameters are that command's options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from docloom import plans
from docloom.functions.embedding import TextModel
from docloom.functions.onnx_model import OnnxModel
from docloom.plans import backups, indexes, restores
from docloom.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def _text_model(name: str) -> TextModel:
    return pkgutil.resolve_name(name) if ":" in name else OnnxModel(name)


# Keyword arguments to ``add_argument`` for each supported parameter type.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    TextModel: {"type": _text_model, "metavar": "ONNX_FOLDER|MODULE:NAME"},
}

# These jobs report failures as rows instead of raising. Any matching row causes a non-zero exit status.
_FAILURE_CONDITIONS = {
    restores.restore_backup: f"status = '{restores.FAILED}'",
    backups.backup_restore_verify: "missing_rows + extra_rows > 0",
    indexes.restore_with_indexes: f"status = '{indexes.FAILED}'",
    indexes.build_restored_indexes: f"status = '{indexes.FAILED}'",
    indexes.restore_search_indexes: f"status = '{indexes.FAILED}'",
}


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find public functions that take a SparkSession and return a DataFrame, by default in ``docloom.plans``."""
    jobs = {}
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for module in modules or (
        importlib.import_module(info.name) for info in plan_modules
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            hints = function.__annotations__
            is_job = (
                hints.get("spark") is SparkSession and hints.get("return") is DataFrame
            )
            if (
                is_job
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument. Parameters of unsupported types can only be set from Python."""
    types = (
        get_args(parameter.annotation)
        if isinstance(parameter.annotation, UnionType)
        else [parameter.annotation]
    )
    kwargs = next(
        (
            _ARGPARSE_OPTIONS_BY_TYPE[type_]
            for type_ in types
            if type_ in _ARGPARSE_OPTIONS_BY_TYPE
        ),
        None,
    )
    if kwargs is None:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, a part is printed",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Jobs | None = None,
) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(spark or build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
    return int(
        job in _FAILURE_CONDITIONS
        and not result_df.filter(_FAILURE_CONDITIONS[job]).isEmpty()
    )

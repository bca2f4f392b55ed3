"""Command-line interface: ``python -m clickloom JOB SOURCE [OUTPUT] [--option VALUE ...]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from clickloom.plans.learning import examples, matrices
from clickloom.plans.movies import recommendation as movie_recommendation
from clickloom.plans.movies import reports
from clickloom.plans.news import cleaning, readership, texts, warehouse
from clickloom.plans.news import recommendation as news_recommendation
from clickloom.plans.news import training_data as news_training_data
from clickloom.plans.shop import (
    features,
    insights,
    loading,
    prediction,
    rules,
    supplied_features,
)
from clickloom.plans.shop import training_data as shop_training_data
from clickloom.plans.storage import upkeep
from clickloom.plans.text import words
from clickloom.session import build_session
from clickloom.sources.tables import write_table

JOB_MODULES = (
    *(
        loading,
        insights,
        features,
        rules,
        shop_training_data,
        prediction,
        supplied_features,
    ),
    *(cleaning, warehouse, readership, texts, news_training_data, news_recommendation),
    *(reports, movie_recommendation, examples, matrices, upkeep, words),
)

Job = Callable[..., DataFrame]


def find_jobs(modules: Sequence[types.ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Map command names to the public functions in ``modules`` whose first parameters are ``(spark, source)``."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Behaviour-log analytics and recommendation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, allow_abbrev=False
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="folder that holds the input tables or files"
        )
        subparser.add_argument("output", nargs="?", help="folder for the results")

        annotations = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, annotations[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> None:
    """Run a job and show its first rows. Write the result to ``output``, if given, unless the job handles that."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)

    spark = build_session(f"clickloom {job.__name__}")
    if "output" in inspect.signature(job).parameters:
        result = job(spark, source, output, **options)
    else:
        result = job(spark, source, **options)
        if output:
            result = write_table(result, f"{output}/{job.__name__}")
    result.show()


class _CollectPairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation
) -> None:
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)

    def parse_key_value(text: str) -> tuple:
        key, value = text.split("=", 1)
        return type_args[0](key), type_args[1](value)

    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif annotation is date:
        kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    elif origin is typing.Literal:
        kwargs = {"choices": type_args}
    elif origin is tuple:
        kwargs = {"type": type_args[0], "nargs": "+"}
    elif origin is Mapping:
        kwargs = {
            "type": parse_key_value,
            "nargs": "+",
            "action": _CollectPairs,
            "metavar": "KEY=VALUE",
        }
    elif origin is Callable:
        kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    else:
        kwargs = {"type": annotation}

    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)

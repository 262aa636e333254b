"""Run any job from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame

from featuresweep.plans import (
    baselines,
    boosted,
    estimates,
    evaluation,
    features,
    incremental,
    ingest,
    profiles,
    regression,
    scoring,
    searches,
    tuning,
)
from featuresweep.session import start_session
from featuresweep.streaming import events, models

_JOB_MODULES = (
    ingest,
    features,
    profiles,
    estimates,
    tuning,
    boosted,
    scoring,
    baselines,
    regression,
    searches,
    evaluation,
    incremental,
    events,
    models,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark, input_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the requested job and write or display the resulting DataFrame."""
    options = vars(_build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job_name = options.pop("job")
    result_path = options.pop("result", None)
    result = discover_jobs(modules)[job_name](start_session(job_name), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature.

    Keyword-only parameters are skipped unless their name ends in ``_dir``.
    """
    parser = argparse.ArgumentParser("featuresweep", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("input_dir", help="folder or URI of the input")
        subparser.add_argument(
            "--result", help="new Parquet table for the result, else it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if parameter.name.endswith("_dir"):
                subparser.add_argument(
                    flag, required=default is parameter.empty, metavar="FOLDER"
                )
            elif parameter.kind is not parameter.KEYWORD_ONLY:
                parse = partial(_parse_option_value, default)
                subparser.add_argument(
                    flag, type=parse, metavar="JSON", help=f"default: {default}"
                )
    return parser


def _parse_option_value(default: object, text: str) -> object:
    """Parse an option as JSON. Strings need no quotes; dataclasses need only overridden fields."""
    if isinstance(default, str):
        return text
    value = json.loads(text)
    return replace(default, **value) if is_dataclass(default) else value

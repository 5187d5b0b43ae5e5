"""Command-line interface that exposes each job in ``chartloom.queries`` as a subcommand."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from chartloom import queries
from chartloom.functions.segments import Years
from chartloom.session import build_session


def _years(text: str) -> Years:
    return None if text == "any" else tuple(int(year) for year in text.split(","))


def _names(text: str) -> list[str]:
    return text.split(",")


# Converter and help text for parameters whose type is not inferred from their default value.
_PARAMETERS = {
    "source": (str, "folder of Parquet tables, or catalog:<database>"),
    "output": (str, "folder for what the job stores"),
    "encounter_id": (str, "the encounter, exactly as the documents spell it"),
    "encounter_ids": (_names, "encounters, such as 5001445,5001446"),
    "columns": (
        _names,
        "text columns, such as history,findings; by default chosen by name",
    ),
    "order": (_names, "columns that give the reading order, such as updated_at"),
    "index": (str, "the output folder of search_phrases"),
    "phrases": (
        _names,
        "phrases to search for as a whole, such as 'chest pain,left arm'",
    ),
    "every": (str, "keep running, with a batch at this interval, such as '5 minutes'"),
    "years": (_years, "years whose dates are events, such as 2023,2024, or any"),
    "embedder": (pkgutil.resolve_name, "an embedder, as module:name"),
    "passage_embedder": (
        pkgutil.resolve_name,
        "an embedder for passages, if it is another",
    ),
    "generator": (pkgutil.resolve_name, "a generator, as module:name"),
}


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by name."""
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        n: job
        for n, job in members
        if job.__module__ == module.__name__ and n[0] != "_"
    }


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs from all modules in ``chartloom.queries``, sorted by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is False:
        command.add_argument(flag, action="store_true")
    else:
        converter, help_text = _PARAMETERS.get(
            parameter.name, (type(default), f"default: {default}")
        )
        required = default is parameter.empty
        command.add_argument(
            flag, type=converter, default=default, required=required, help=help_text
        )


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, module: ModuleType | None = None) -> None:
    """Run a job from ``module`` or ``discover_jobs``, then save its result or show the first rows."""
    options = vars(
        _build_parser(
            get_module_jobs(module) if module else discover_jobs()
        ).parse_args(argv)
    )
    job, save_path, master = (options.pop(name) for name in ("job", "save", "master"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)

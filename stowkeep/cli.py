"""Command-line interface: `python -m stowkeep <job> <input> [options]`.

Every public function of a `jobs` module is a command. Its docstring is the help text and its
keyword parameters are the options, which keeps the CLI in sync with the code.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from stowkeep.session import build_session
from stowkeep.sinks.files import write_delimited, write_path_list, write_table

PACKAGES = (
    "ingest",
    "model",
    "inventory",
    "cleanup",
    "fleet",
    "cost",
    "plans",
    "transfers",
    "archive",
    "copylog",
    "streaming",
    "learning",
    "sinks",
)

# Help text for parameters shared by many jobs. The rest are documented in their job's docstring.
SHARED_HELP = {
    "data_dir": "the folder of input tables",
    "planned": "the output folder of the planning job",
    "listed": "the output folder of the job that wrote the lists",
    "output": "where to keep the files that the job writes; without it they are thrown away",
    "workspaces": "only these workspaces, each written namespace/name",
    "workspace": "one workspace, written namespace/name",
    "logs": "only the copy logs with these names",
    "lists": "only the path lists with these names",
    "list_file": "a plain list with one path per line, or a folder of its parts",
    "keep": "file types to spare besides notebooks",
    "submissions_only": "nominate only the outputs of workflow submissions",
    "agenda_file": "a headerless, tab-separated agenda",
    "manifest_file": "a tab-separated manifest with a header",
    "settings_file": "a JSON file with the lists `namespaces` and `tags`",
    "store": "what stands for gs:// when files are opened",
    "replace": "let a copy replace a different file at its destination, instead of failing",
    "files_per_batch": "the most input files to take at a time",
    "poll_seconds": "keep running, and look for new files this often",
}

WRITERS = {"parquet": write_table, "tsv": write_delimited, "paths": write_path_list}

Job = Callable[..., DataFrame]


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by command name."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_jobs() -> dict[str, Job]:
    """Import and collect the jobs of all `PACKAGES`."""
    return collect_jobs(
        *(import_module(f"stowkeep.{package}.jobs") for package in PACKAGES)
    )


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="stowkeep", description="Storage housekeeping on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            epilog=inspect.getdoc(inspect.getmodule(job)),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        _, input_param, *options = inspect.signature(job).parameters.values()
        command.add_argument(input_param.name, help=SHARED_HELP.get(input_param.name))
        for option in options:
            command.add_argument(
                f"--{option.name.replace('_', '-')}", **_argument_kwargs(option)
            )
        group = command.add_argument_group("the returned rows")
        group.add_argument("--save", metavar="PATH", help="write them to a new folder")
        group.add_argument("--format", choices=WRITERS, default="parquet")
        group.add_argument(
            "--show", type=int, default=10, metavar="N", help="or print N of them"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: dict[str, Job] | None = None,
) -> None:
    """Run one job, and save or print the rows that it returns."""
    parser = build_parser(jobs or discover_jobs())
    options = vars(parser.parse_args(argv))
    job, save, save_format, show = (
        options.pop(key) for key in ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stowkeep").setLevel(
        logging.INFO if "output" in options else logging.WARNING
    )
    try:
        result = job(spark or build_session(), **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"stowkeep: {error}\n")
    if save:
        WRITERS[save_format](result, save)
    elif show:
        result.show(show, truncate=100)


def _argument_kwargs(option: inspect.Parameter) -> dict:
    """Build `add_argument` kwargs. Omitted options are suppressed so the job's defaults apply."""
    required = option.default is option.empty
    help_text = SHARED_HELP.get(option.name, "")
    if option.default and not required:
        help_text += f" (default: {option.default})"
    kwargs = {"required": required, "default": argparse.SUPPRESS, "help": help_text}

    origin = get_origin(option.annotation)
    type_args = get_args(option.annotation)
    if option.annotation is bool:
        return kwargs | {"action": "store_true"}
    if origin is Literal:
        return kwargs | {"choices": type_args}
    if origin is Sequence:
        return kwargs | {"action": "extend", "nargs": "+", "type": type_args[0]}
    return kwargs | {"type": type_args[0] if type_args else option.annotation}

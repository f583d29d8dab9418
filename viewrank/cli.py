"""Command-line interface: `viewrank JOB DATA_DIR [options]`, with one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from viewrank.jobs import JOBS, TOOLS
from viewrank.session import build_session


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    """Map an annotation to argparse kwargs. Timestamps and other unhandled types stay strings."""
    arg_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if get_origin(arg_type) is Collection:
        return {"nargs": "+"}
    return {"type": arg_type} if arg_type in (int, float) else {}


def _add_job_subcommand(subparsers: Any, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.add_argument(
        "data_dir", help="folder of the input tables, or several with commas"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            required=required,
            help="required" if required else "default: %(default)s",
            **_get_argument_kwargs(parameter.annotation),
        )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="viewrank", description="Content popularity on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (JOBS | TOOLS).items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print or save its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = (JOBS | TOOLS)[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("viewrank").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"viewrank: {error}\n")
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)

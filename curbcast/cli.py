"""Run curbcast jobs from the command line. Each job prints its result as JSON."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from curbcast import commands
from curbcast.operators.zones import DEFAULT_BOROUGH
from curbcast.session import session_builder
from curbcast.sources.journal import to_json

# Maps a command parameter's type annotation to its add_argument() kwargs.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    int | None: {"type": int},
    float | None: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    list[str]: {"nargs": "+"},
    list[str] | None: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: one subcommand per ``commands.COMMANDS`` entry, one option per parameter."""
    parser = argparse.ArgumentParser(prog="curbcast", description=__doc__)
    parser.add_argument("--project", help="folder into which jobs publish")
    parser.add_argument("--data", help="folder with the input tables as <name>.parquet")
    parser.add_argument(
        "--trip-files", help="monthly trip files to use instead of taxi_trips"
    )
    parser.add_argument(
        "--zone-csv", help="CSV zone list to use instead of zone_lookup"
    )
    parser.add_argument(
        "--borough", default=DEFAULT_BOROUGH, help="whose zones are forecast"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        doc = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Expected errors print one line to stderr and return exit status 1."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    global_args = [
        options.pop(key)
        for key in ("project", "data", "trip_files", "zone_csv", "borough")
    ]
    context = commands.Context(spark or session_builder().getOrCreate(), *global_args)
    try:
        result = command(context, **options)
    except (ValueError, FileExistsError) as error:
        print(f"curbcast: {error}", file=sys.stderr)
        return 1
    print(to_json(result), end="")
    return 0

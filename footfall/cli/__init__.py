"""Command-line interface with one subcommand per job, dashboard query, stream and report."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from footfall.cli.commands import COMMANDS
from footfall.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its result as JSON lines, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        print(f"footfall: {error}", file=sys.stderr)
        return 2
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(
            f"footfall: nothing is at {error.getMessageParameters()['path']}",
            file=sys.stderr,
        )
        return 2
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif args.save:
        result.write.parquet(args.save)
    else:
        _print_rows(result, args.limit)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="footfall", description="Company popularity from access logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, parent_parsers) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=parent_parsers,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
    return parser


def _print_rows(df: DataFrame, limit: int) -> None:
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    lines = df.limit(limit + 1).select(row_json).collect()
    for (line,) in lines[:limit]:
        print(line)
    if len(lines) > limit:
        print(
            "footfall: there are more rows; raise --limit or use --save",
            file=sys.stderr,
        )

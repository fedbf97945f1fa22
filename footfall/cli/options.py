"""Shared CLI option groups, each defined as an argparse parent parser."""

from __future__ import annotations

from argparse import ArgumentParser
from datetime import datetime
from typing import Any

from footfall.functions.labels import LABELLINGS, NEAREST
from footfall.functions.sketches import DEFAULT_LG_K
from footfall.plans.ranges import DEFAULT_RANGE, PRESETS
from footfall.sources.access_log import DAILY_FILE_GLOB


def option(name: str, **kwargs: Any) -> ArgumentParser:
    """Create a parent parser with a single option, forwarding `kwargs` to `add_argument`."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _combine_options(*parsers: ArgumentParser) -> ArgumentParser:
    return ArgumentParser(add_help=False, parents=parsers)


STORE = option("--store", required=True, help="folder of the stored tables")
TRACKED = option("--tracked", required=True, help="CSV list of the tracked companies")
NAMES = option("--names", required=True, help="the public file of NAME:KEY: lines")
LANDING = option(
    "--landing", required=True, help="folder of deliveries, as file_id=<n>/<name>"
)
DATASET = option(
    "--dataset", required=True, help="folder of a dataset's Parquet tables"
)
BY_DAY = option(
    "--by-day",
    action="store_true",
    help="file cells by day, for a store that gets small updates",
)
LG_K = option(
    "--lg-k", type=int, default=DEFAULT_LG_K, help="sketches get 2 ** LG_K registers"
)
LABELLING = option(
    "--labelling",
    choices=LABELLINGS,
    default=NEAREST.name,
    help="how times get their labels",
)

RANGE = _combine_options(
    option(
        "--range", default=DEFAULT_RANGE, help="both ends count (default: %(default)s)"
    ),
    option(
        "--preset",
        choices=PRESETS,
        help="a range relative to --now, in place of --range",
    ),
    option(
        "--now",
        type=datetime.fromisoformat,
        help="the present moment (default: the clock's)",
    ),
)
LOGS = _combine_options(
    option("--logs", required=True, help="folder of the daily CSV logs"),
    option("--name-glob", default=DAILY_FILE_GLOB, help="names of the files to read"),
    option(
        "--quoted", action="store_true", help="the logs quote fields that hold commas"
    ),
)
ROWS = _combine_options(
    option(
        "--limit",
        type=int,
        default=200,
        help="the most rows to print (default: %(default)s)",
    ),
    option(
        "--save", help="write all rows to this new Parquet folder instead of printing"
    ),
)

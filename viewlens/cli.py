"""Run the jobs, streams and reports over a TV service's viewing and search logs."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewlens import catalog, commands
from viewlens.functions.content import ACTIVENESS_THRESHOLD
from viewlens.periods import parse_day
from viewlens.sources.csv_files import BrokenMapError

_DATE_RANGE_KWARGS = {"nargs": 2, "metavar": ("FIRST", "LAST")}
_OPTIONS = {
    "--data": {"help": "folder of the archived tables"},
    "--viewing": {"help": "folder where the daily viewing files land"},
    "--search": {"help": "folder where the daily search folders land"},
    "--late": {"help": "folder that holds content_late, if the archive does not"},
    "--requests": {"help": "Parquet table with the column Contract"},
    "--input": {"help": "folder where the daily files or folders land"},
    "--output": {"help": "folder to write to"},
    "--stored": {"help": "folder of a table that a job or stream keeps"},
    "--map": {"help": "CSV file whose header names the columns keyword and category"},
    "--sheets": {"help": "folder of returned label sheets"},
    "--days": {"help": "range of days, as yyyymmdd", **_DATE_RANGE_KWARGS},
    "--search-days": {
        "help": "range of search days, as yyyymmdd",
        **_DATE_RANGE_KWARGS,
    },
    "--before": {
        "help": "earlier range of search days, as yyyymmdd",
        **_DATE_RANGE_KWARGS,
    },
    "--after": {
        "help": "later range of search days, as yyyymmdd",
        **_DATE_RANGE_KWARGS,
    },
    "--through": {
        "help": "Sunday of the last finished week, as yyyymmdd",
        "type": parse_day,
    },
    "--jdbc-url": {"help": "JDBC URL of the database"},
    "--jdbc-options": {
        "help": "local file of name=value lines, such as user and password"
    },
    "--table": {"help": "database table, if not named after the job"},
    "--files": {"help": "number of CSV files to write", "type": int},
    "--threshold": {
        "help": "most (type, day) pairs that still count as low activeness",
        "type": int,
        "default": ACTIVENESS_THRESHOLD,
    },
    "--skip-missing-days": {
        "help": "go on if a day has no file",
        "action": "store_true",
    },
    "--folded": {
        "help": "ignore case, spacing and Unicode form",
        "action": "store_true",
    },
    "--run-id": {"help": "name of the run; repeat it to continue after a stop"},
    "--interval": {
        "help": "keep running and look for files this often, as in '1 minute'"
    },
    "--files-per-batch": {"help": "most files to take in one batch", "type": int},
    "--set": {
        "help": "another period, day or number for the query; see 'describe'",
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--show": {
        "help": "print the schema and this many rows",
        "type": int,
        "metavar": "ROWS",
    },
}

_SEARCH_OPTIONS = "--input --before --after"
_LOAD_OPTIONS = "--jdbc-options --table --show"
# Maps each command handler to its (required, optional) CLI options.
_COMMANDS = {
    commands.viewing_profile: (
        "--input --days --output --jdbc-url",
        f"{_LOAD_OPTIONS} --files --threshold --skip-missing-days",
    ),
    commands.keyword_popularity: (
        f"{_SEARCH_OPTIONS} --output --jdbc-url",
        f"{_LOAD_OPTIONS} --files",
    ),
    commands.search_trend: (
        f"{_SEARCH_OPTIONS} --map --jdbc-url",
        f"{_LOAD_OPTIONS} --folded",
    ),
    commands.label_keywords: (f"{_SEARCH_OPTIONS} --map --output", "--sheets --show"),
    commands.upsert_map: ("--map --sheets --output", "--show"),
    commands.archive_deliveries: (
        "--viewing --search --data",
        "--days --search-days --map --show",
    ),
    commands.import_tables: ("--input --data", ""),
    commands.erase_customers: ("--data --requests", "--show"),
    commands.publish_warehouse: (
        "--data --map --days --before --after --output --run-id --jdbc-url",
        "--jdbc-options --show",
    ),
    commands.refresh_warehouse: (
        "--data --days --before --after --output --run-id",
        "--show",
    ),
    commands.update_profile: ("--data --days --output", "--show"),
    commands.load_daily_durations: ("--data --output", "--days --show"),
    commands.merge_late_records: ("--data --output", "--late --show"),
    commands.update_genre_history: ("--data --output", "--through --show"),
    commands.ingest_viewing_files: (
        "--input --days --output",
        "--skip-missing-days --show",
    ),
    commands.compact_search_log: ("--input --output", "--show"),
    commands.stream: ("--input --output", "--map --interval --files-per-batch"),
    commands.query: ("--data", "--output --set --show"),
    commands.export_table: ("--stored", f"--output --files --jdbc-url {_LOAD_OPTIONS}"),
    commands.superseded_folders: ("--stored", ""),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(prog="viewlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, (required, optional) in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, show=None)
        for option in required.split():
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])

    query_name_kwargs = {
        "choices": catalog.queries(),
        "metavar": "NAME",
        "help": "see 'list'",
    }
    subparsers.choices["stream"].add_argument("name", choices=commands.STREAMS)
    subparsers.choices["query"].add_argument("name", **query_name_kwargs)
    subparsers.choices["query"].set_defaults(show=20)
    subparsers.add_parser("list", help="List the named queries.")
    subparsers.add_parser("describe", help="Explain a named query.").add_argument(
        "name", **query_name_kwargs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {catalog.get_summary(query)}")
        return
    if args.command == "describe":
        print(catalog.get_description(catalog.queries()[args.name]))
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewlens").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"viewlens {args.command}")
    try:
        result_df = args.run(
            builder.config("spark.ui.enabled", "false").getOrCreate(), args
        )
    except (FileNotFoundError, BrokenMapError) as error:
        raise SystemExit(f"viewlens {args.command}: {error}") from error
    if args.show and result_df is not None:
        result_df.printSchema()
        result_df.show(args.show, truncate=60)

"""Command-line interface: `recurra <name> <folder> [options]` runs a query, job or stream from the catalog."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from recurra import catalog
from recurra.session import build_session
from recurra.sources.csv_files import write_csv
from recurra.streaming.runner import TriggerOptions

# Parameters that can be set from the CLI. Each command exposes only those in its function's signature.
_OPTIONS = {
    "output_dir": {
        "help": "where the job keeps its tables; give the same folder again to resume or update"
    },
    "as_of": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the reporting day; today by default",
    },
    "database": {"help": "the database that receives the tables"},
    "customer_filter": {"help": "a SQL condition on customers"},
    "plan_filter": {"help": "a SQL condition on subscriptions"},
    "batches": {"type": int, "help": "into how many batches the feed is cut"},
    "segments": {"type": int, "help": "the most segments to form"},
    "missing_text": {
        "action": argparse.BooleanOptionalAction,
        "help": "read NA and the like as missing in text too",
    },
    "multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "allow line breaks inside CSV values",
    },
    "compression": {
        "choices": ("gzip", "bzip2", "none"),
        "help": "how the clean CSV files are compressed",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or show its first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("recurra").setLevel(logging.INFO)

    entry_point = catalog.ENTRY_POINTS[args.command]
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if args.command in catalog.STREAMS:
        options["pace"] = TriggerOptions(args.files_per_batch, args.poll_interval)
    result_df = entry_point(
        build_session(f"recurra {args.command}"), args.data_dir, **options
    )

    if args.save_csv:
        write_csv(result_df, args.save_csv, replace=False)
    elif args.save_parquet:
        result_df.write.parquet(args.save_parquet)
    else:
        result_df.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per catalog entry, using each function's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="recurra", description="Revenue, churn and billing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, entry_point in catalog.ENTRY_POINTS.items():
        description = inspect.getdoc(entry_point)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the raw exports")

        for parameter in inspect.signature(entry_point).parameters.values():
            if parameter.name in _OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                default = (
                    date.today() if parameter.name == "as_of" else parameter.default
                )
                subparser.add_argument(
                    flag, default=default, **_OPTIONS[parameter.name]
                )
        if name in catalog.STREAMS:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                default=TriggerOptions.files_per_batch,
                help="micro-batch size",
            )
            subparser.add_argument(
                "--poll-interval",
                help="keep running and look for files this often, like '1 minute'",
            )

        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="print so many rows of the result",
        )
        output_group.add_argument(
            "--save-csv",
            metavar="FOLDER",
            help="write the result to a new folder as CSV",
        )
        output_group.add_argument(
            "--save-parquet",
            metavar="FOLDER",
            help="write the result to a new folder as Parquet",
        )
    return parser

"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import utc_now
from clickmill.plans import (
    analysis,
    compaction,
    end_to_end,
    exploration,
    features,
    history,
    ingestion,
    maintenance,
    migration,
    modelling,
    storage,
    validation,
)
from clickmill.session import build_session
from clickmill.sources.json_files import JsonLayout
from clickmill.sources.outputs import Format
from clickmill.streaming import counts, dimensions, events
from clickmill.streaming.runner import Pace

log = logging.getLogger("clickmill")

COMMANDS: dict[str, Callable] = {
    "run-all": end_to_end.run_end_to_end,
    "ingest": ingestion.run_ingestion,
    "users": ingestion.run_user_profiles,
    "store": storage.run_storage,
    "store-events": storage.run_event_storage,
    "store-snapshot": storage.run_user_snapshot,
    "validate": validation.run_validation,
    "report": validation.run_quality_report,
    "quarantine": validation.run_quarantine,
    "profile-feed": analysis.run_feed_profile,
    "profile-events": analysis.run_event_profile,
    "profile-users": analysis.run_snapshot_profile,
    "features": features.run_features,
    "range-features": features.run_range_features,
    "fit-encodings": features.run_encoding_fit,
    "encode": features.run_encoding,
    "explore": exploration.run_exploration,
    "behaviour": analysis.run_behaviour,
    "sessions": history.run_sessions,
    "product-history": history.run_product_history,
    "point-in-time": history.run_point_in_time,
    "migrate-events": migration.run_event_migration,
    "migrate-users": migration.run_user_migration,
    "compact": compaction.run_compaction,
    "repair-day": maintenance.run_day_repair,
    "merge-late": maintenance.run_late_merge,
    "upsert-products": maintenance.run_product_upsert,
    "upsert-users": maintenance.run_user_upsert,
    "stream-events": events.stream_ingest_events,
    "stream-deliveries": events.stream_deliveries,
    "stream-features": events.stream_event_features,
    "stream-users": dimensions.stream_refresh_users,
    "stream-products": dimensions.stream_products,
    "stream-quality": counts.stream_quality_counts,
    "stream-hourly": counts.stream_hourly_events,
    "related": modelling.run_related_products,
    "nearest": modelling.run_nearest_products,
    "segments": modelling.run_product_segments,
    "embeddings": modelling.run_embeddings,
    "recommend": modelling.run_recommendations,
    "train-purchases": modelling.run_purchase_training,
    "score-purchases": modelling.run_purchase_scoring,
}

_DAY = {"type": date.fromisoformat, "metavar": "DATE"}
_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}


class _Weights(argparse.Action):
    """Parse arguments such as ``purchase=3`` into a dictionary of weights."""

    def __call__(self, parser, namespace, values, option_string=None):
        matches = [re.fullmatch(r"(.*)=(-?\d+)", value) for value in values]
        if not all(matches):
            parser.error(f"{option_string} takes values such as purchase=3")
        setattr(namespace, self.dest, {match[1]: int(match[2]) for match in matches})


# The argparse settings for every supported job parameter.
OPTIONS = {
    "source": {"help": "raw events"},
    "events": {"help": "typed events, as CSV or Parquet"},
    "users": {"help": "user profiles, as JSON"},
    "documents": {"help": "fetched JSON arrays of user profiles"},
    "products": {"help": "the product master, as CSV or Parquet"},
    "features": {"help": "the folder that a feature job wrote"},
    "results": {"help": "the quality results that validation wrote"},
    "lake": {"help": "the lake's root folder"},
    "old_lake": {"help": "the root folder of the lake to take over; it stays as it is"},
    "quarantine": {"help": "the folder for malformed records"},
    "output": {"help": "the folder to write; earlier output in it is replaced"},
    "work": {"help": "the folder for all stages' outputs"},
    "encodings": {"help": "the folder of the saved encodings"},
    "model": {"help": "the folder of the saved model"},
    "table": {"help": "the folder of the table that the stream keeps"},
    "checkpoint": {"help": "the folder in which the stream records its progress"},
    "as_of": {
        **_TIME,
        "help": "later events lie in the future (UTC unless it has a zone)",
    },
    "until": {**_TIME, "help": "learn only from what happened before this time"},
    "since": {**_TIME, "help": "use only what happened from this time on"},
    "today": {**_DAY, "help": "the date from which ages are counted"},
    "snapshot_date": {**_DAY, "help": "the date of the user snapshot to write"},
    "day": {**_DAY, "help": "the day to rebuild"},
    "first_day": {**_DAY, "help": "the first day folder to read"},
    "last_day": {**_DAY, "help": "the last day folder to read"},
    "seed": {"type": int, "help": "the same seed gives the same result"},
    "k": {"type": int, "help": "how many to find"},
    "allowed": {"nargs": "+", "metavar": "TYPE", "help": "the event types to accept"},
    "weights": {
        "nargs": "+",
        "action": _Weights,
        "metavar": "TYPE=N",
        "help": "others weigh 1",
    },
    "pause_minutes": {"type": float, "help": "a longer pause ends a session"},
    "rows_per_file": {"type": int, "help": "the most rows in one file"},
    "multi_line": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether quoted CSV cells may hold line breaks; if not, large files are split",
    },
    "file_format": {
        "choices": get_args(Format),
        "help": "text is CSV, or JSON for profiles",
    },
    "json_layout": {
        "choices": get_args(JsonLayout),
        "help": "how the user files are laid out",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Clickstream jobs for Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = re.sub(
            r"``(\w+)``", lambda match: _to_flag(match[1]), inspect.getdoc(job)
        )
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return the process exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job(
            build_session(f"clickmill {job.__name__}", master, spark_conf), **options
        )
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        log.error("%s", exc)
        return 1

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        # Summaries have few columns and rows. Wide data tables only need a short preview.
        result.show(100 if len(result.columns) <= 6 else 5, truncate=40)
    else:
        print(result)
    return 0


def _to_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    now = utc_now()
    defaults = {
        "as_of": now,
        "today": now.date(),
        "snapshot_date": now.date(),
        "seed": 0,
    }
    if job is end_to_end.run_end_to_end:
        # Require an explicit cutoff, since a run can only resume with its original cutoff time.
        del defaults["as_of"]

    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if name == "pace":
            parser.add_argument(
                "--every", help='keep running at this interval, like "5 minutes"'
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="the most files in one batch"
            )
            continue
        has_default = parameter.default is not parameter.empty
        parser.add_argument(
            _to_flag(name),
            required=not has_default and name not in defaults,
            default=parameter.default if has_default else defaults.get(name),
            **OPTIONS[name],
        )

"""Resumable end-to-end pipeline, from raw events to the feature table."""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.labels import EVENT_WEIGHTS
from clickmill.functions.rules import VALID_EVENT_TYPES
from clickmill.functions.times import as_utc
from clickmill.plans.features import run_features
from clickmill.plans.ingestion import run_ingestion, run_user_profiles
from clickmill.plans.storage import run_storage
from clickmill.plans.validation import (
    ValidationOutputs,
    run_quality_report,
    run_validation,
)
from clickmill.session import run_concurrently
from clickmill.sources import files
from clickmill.sources.inputs import read_features
from clickmill.sources.outputs import Format

log = logging.getLogger(__name__)


def run_end_to_end(
    spark: SparkSession,
    source: str,
    work: str,
    as_of: datetime,
    seed: int,
    file_format: Format = "parquet",
    multi_line: bool | None = None,
    allowed: Collection[str] = VALID_EVENT_TYPES,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> DataFrame:
    """Ingest, build users, store, validate, report and prepare features, writing under ``work``.

    Returns the feature table. A failed stage fails the run. A rerun with the same settings skips
    completed stages and retries the failed one.
    """
    as_of = as_utc(as_of)
    run_date = as_of.date()
    files.require_input(spark, source, "raw events")
    options = multi_line, sorted(allowed), sorted(weights.items())
    progress = _init_progress_folder(
        spark, work, (source, as_of.isoformat(), seed, file_format, *options)
    )
    events, users, lake, report, features = (
        f"{work}/{name}"
        for name in ("clean_events", "users", "lake", "report", "features")
    )
    validated = ValidationOutputs(f"{work}/validated")
    format_options = {"file_format": file_format, "multi_line": multi_line}

    # Stages within a step are independent, so they can run concurrently.
    steps = [
        {
            "ingestion": partial(
                run_ingestion, spark, source, events, as_of, **format_options
            ),
            "profiles": partial(
                run_user_profiles,
                spark,
                source,
                users,
                seed,
                run_date,
                **format_options,
            ),
        },
        {"storage": partial(run_storage, spark, events, users, lake, run_date)},
        {
            "validation": partial(
                run_validation, spark, lake, validated.root, as_of, allowed, file_format
            )
        },
        {
            "report": partial(run_quality_report, spark, validated.results, report),
            "features": partial(
                run_features,
                spark,
                validated.events,
                validated.products,
                features,
                file_format=file_format,
                weights=weights,
            ),
        },
    ]
    for stages in steps:
        runs = [
            partial(_run_stage_once, spark, progress, name, stage)
            for name, stage in stages.items()
        ]
        run_concurrently(spark, *runs)
    return read_features(spark, features)


def _run_stage_once(
    spark: SparkSession, progress: str, name: str, stage: Callable
) -> None:
    if files.list_complete_folders(spark, f"{progress}/{name}"):
        log.info("Stage %s finished earlier", name)
        return
    result = stage()
    files.mark_complete(spark, f"{progress}/{name}")
    log.info(
        "Stage %s finished %s", name, "" if isinstance(result, DataFrame) else result
    )


def _init_progress_folder(spark: SparkSession, work: str, settings: tuple) -> str:
    """Return the path for stage completion markers. Raise if ``work`` has run with other settings."""
    settings_hash = hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
    if any(
        not path.endswith(settings_hash)
        for path in files.glob(spark, f"{work}/_progress/*")
    ):
        raise ValueError(
            f"{work} holds a run with another input, cut-off time or setting"
        )
    return f"{work}/_progress/{settings_hash}"

"""End-to-end tests for the batch jobs and the CLI. Malformed records are synthetic."""

import inspect
from pathlib import Path

import pandas as pd
import pytest

from clickmill import cli
from clickmill.operators.features import FeatureCounts
from clickmill.plans import analysis, end_to_end
from clickmill.plans.exploration import run_exploration
from clickmill.plans.features import run_encoding, run_encoding_fit, run_features
from clickmill.plans.ingestion import IngestCounts, run_ingestion, run_user_profiles
from clickmill.plans.validation import (
    ValidationOutputs,
    clean_products,
    run_quality_report,
    run_quarantine,
    run_validation,
)
from clickmill.queries import validation
from clickmill.queries.features import RAW_TO_FEATURES_SQL
from clickmill.queries.tables import get_feature_input_paths, load, path, restore_lake
from clickmill.schemas import EVENT_SCHEMA, PRODUCT_SCHEMA
from clickmill.sources.csv_files import read_csv_as_strings, read_csv, read_written_csv
from clickmill.sources.days import write_event_partitions
from clickmill.sources.feed import write_feed
from clickmill.sources.inputs import read_features
from clickmill.sources.lake import Lake
from clickmill.sources.snapshots import write_snapshot
from tests.builders import (
    HEADER,
    NOW,
    data_file_mtimes,
    events,
    line,
    rows,
    users,
    values,
    write_file,
)
from tests.catalogue import SQL
from tests.compare import assert_same_table, run_sql
from tests.faults import stopped_at


@pytest.fixture
def deliveries(folder) -> str:
    write_file(
        f"{folder}/in/a.csv",
        HEADER,
        line(),
        line(user_id="02", product_id="p2", price=9, event_type="purchase"),
        line(user_id=3, price="free", event_time="never"),
        line(event_time="2038-01-01"),
        line(brand='"open'),
        "",
        HEADER,
    )
    write_file(
        f"{folder}/in/b.csv",
        ",".join(reversed(HEADER.split(","))),
        ",".join(
            reversed(
                line(event_time="2025-01-06T13:00:00+01:00", price="50e-1").split(",")
            )
        ),
    )
    return f"{folder}/in"


@pytest.fixture
def feature_files(folder) -> tuple[str, str]:
    events_path = write_file(
        f"{folder}/events.csv",
        "user_id,product_id,event_time,event_type",
        *["1,p1,2024-01-01T01:00:00+02:00,Cart"] * 2,
        "1,p2,2024-01-01,view",
        "1,p9,2024-01-01,view",
        "1,p9,never,view",
    )
    products_path = write_file(
        f"{folder}/products.csv",
        "product_id,category_code,brand,price",
        "p1,old,Old,99",
        "p2,b,NA,30",
        "p1,a,A,10",
    )
    return events_path, products_path


def test_ingestion_counts_every_record_and_is_idempotent(spark, deliveries, folder):
    first_dir = f"{folder}/once"
    second_dir = f"{folder}/twice"
    assert run_ingestion(spark, deliveries, first_dir, NOW) == IngestCounts(
        1, 1, 1, 1, kept=2
    )
    assert run_ingestion(spark, first_dir, second_dir, NOW) == IngestCounts(
        0, 0, 0, 0, kept=2
    )
    assert_same_table(
        read_csv(spark, second_dir, EVENT_SCHEMA),
        read_csv(spark, first_dir, EVENT_SCHEMA),
    )


def test_reingestion_preserves_multiline_values(spark, awkward_tables, folder):
    first_counts = run_ingestion(
        spark, path(awkward_tables, "raw_events"), f"{folder}/once", NOW
    )
    second_counts = run_ingestion(spark, f"{folder}/once", f"{folder}/twice", NOW)
    assert second_counts == IngestCounts(0, 0, 0, 0, first_counts.kept)
    assert_same_table(
        *[
            read_csv(spark, f"{folder}/{name}", EVENT_SCHEMA)
            for name in ("once", "twice")
        ]
    )


def test_custom_event_types_and_weights_propagate_to_all_jobs(
    spark, configure, deliveries, folder
):
    configure({"spark.sql.session.timeZone": "UTC"})
    options = "--as-of 2025-02-01 --allowed click --weights click=7"
    assert (
        cli.main(
            f"run-all --source {deliveries} --work {folder}/work {options}".split()
        )
        == 0
    )
    features_df = read_features(spark, f"{folder}/work/features")
    assert rows(features_df, "event_type", "event_weight") == [("click", 7)]
    rejected_df = run_quarantine(
        spark, f"{folder}/work/lake", f"{folder}/out", NOW, allowed=["click"]
    )
    assert rows(rejected_df, "event_type", "reason") == [("purchase", "event_type")]


def test_header_only_input_produces_empty_output(spark, folder):
    source = write_file(f"{folder}/a.csv", HEADER)
    assert run_ingestion(spark, source, f"{folder}/events", NOW) == IngestCounts(
        0, 0, 0, 0, 0
    )
    assert run_user_profiles(spark, source, f"{folder}/users", 0, NOW.date()) == 0
    assert read_csv_as_strings(spark, f"{folder}/events").columns == EVENT_SCHEMA.names


def test_profiles_include_users_with_only_invalid_events(spark, deliveries, folder):
    assert run_user_profiles(spark, deliveries, f"{folder}/users", 0, NOW.date()) == 3


def test_job_does_not_overwrite_its_input(spark, deliveries, folder):
    for output_path in (deliveries, folder):
        with pytest.raises(ValueError, match="holds the input"):
            run_ingestion(spark, deliveries, output_path, NOW)


def test_missing_input_fails_without_writing_output(spark, folder, feature_files):
    missing_path = f"{folder}/absent"
    output_path = f"{folder}/out"
    write_event_partitions(events(spark, {}), Lake(f"{folder}/no_users").events)
    write_snapshot(
        users(spark, {"id": 1}), Lake(f"{folder}/no_events").users, NOW.date()
    )
    for input_name, job, args in [
        ("raw events", run_ingestion, (missing_path, output_path, NOW)),
        ("raw events", run_user_profiles, (missing_path, output_path, 0, NOW.date())),
        ("user snapshot", run_validation, (f"{folder}/no_users", output_path, NOW)),
        ("stored events", run_validation, (f"{folder}/no_events", output_path, NOW)),
        ("validation results", run_quality_report, (missing_path, output_path)),
        ("products", run_features, (feature_files[0], missing_path, output_path)),
        ("saved encodings", run_encoding, (*feature_files, missing_path, output_path)),
    ]:
        with pytest.raises(FileNotFoundError, match=f"No {input_name} found"):
            job(spark, *args)
    assert not Path(output_path).exists()


def test_validation_writes_three_tables_and_overwrites_on_rerun(
    spark, small_tables, folder
):
    lake = restore_lake(spark, small_tables, "stored_events", "user_snapshots")
    outputs = ValidationOutputs(f"{folder}/validated")
    run_validation(
        spark, lake.root, outputs.root, NOW, allowed=["view"], file_format="parquet"
    )
    results_df = run_validation(spark, lake.root, outputs.root, NOW)

    def query_expected(sql: str):
        return run_sql(small_tables, sql)

    assert_same_table(results_df, query_expected(validation.VALIDATE_DATASETS_SQL))
    events_df = read_written_csv(spark, outputs.events, EVENT_SCHEMA)
    assert_same_table(events_df, query_expected(validation.VALIDATE_EVENTS_SQL))
    products_df = read_written_csv(spark, outputs.products, PRODUCT_SCHEMA)
    assert_same_table(products_df, query_expected(validation.BUILD_PRODUCTS_SQL))
    users_df = validation.clean_users(spark, small_tables).select(
        "id", "age", "company"
    )
    assert_same_table(read_csv(spark, outputs.users, users_df.schema), users_df)
    rejected_df = run_quarantine(spark, lake.root, f"{folder}/quarantine", NOW)
    assert_same_table(rejected_df, query_expected(validation.REJECTED_EVENTS_SQL))

    run_quality_report(spark, outputs.results, f"{folder}/report")
    (filename,) = data_file_mtimes(f"{folder}/report")
    summary_df = pd.read_csv(Path(folder, "report", filename)).tail(4)
    totals = query_expected(
        f"FROM ({validation.RETENTION_SUMMARY_SQL}) WHERE dataset = 'total'"
    )
    assert (
        list(summary_df.value.astype(float)) == list(totals.to_pylist()[0].values())[1:]
    )


def test_clean_products_logs_removed_row_count(spark, awkward_tables, caplog):
    master_df = load(spark, awkward_tables, "product_master")
    with caplog.at_level("INFO", "clickmill"):
        cleaned_df = clean_products(master_df, ["row_no"])
    assert f"Removed {master_df.count() - cleaned_df.count()} rows" in caplog.text


def test_features_from_csv_allow_missing_session_and_use_last_product_row(
    spark, feature_files, folder
):
    counts = run_features(spark, *feature_files, f"{folder}/out")
    assert counts == FeatureCounts(
        5, 2, 1, 1, duplicate_rows=1, rows_written=3, median_price=10
    )
    features_df = read_features(spark, f"{folder}/out")
    assert "user_session" not in features_df.columns
    columns = "product_id", "brand", "event_weight", "hour_of_day", "day_of_week_sunday"
    assert rows(features_df, *columns) == [
        ("p1", "A", 2, 23, 1),
        ("p2", "unknown", 1, 0, 0),
        ("p9", "unknown", 1, 0, 0),
    ]


def test_feature_job_reports_missing_columns(spark, feature_files, folder):
    with pytest.raises(
        ValueError, match="from the products: brand, category_code, price"
    ):
        run_features(spark, feature_files[0], feature_files[0], f"{folder}/out")


def test_saved_encodings_reproduce_features(spark, feature_files, folder):
    run_features(spark, *feature_files, f"{folder}/direct")
    run_encoding_fit(spark, *feature_files, f"{folder}/saved")
    assert (
        run_encoding(spark, *feature_files, f"{folder}/saved", f"{folder}/encoded") == 4
    )
    encoded_df, direct_df = (
        read_features(spark, f"{folder}/{name}") for name in ("encoded", "direct")
    )
    assert_same_table(encoded_df.distinct(), direct_df)
    with pytest.raises(ValueError, match="No row has a readable price"):
        run_encoding_fit(
            spark, *feature_files, f"{folder}/saved", until=NOW.replace(year=2000)
        )


def test_exploration_writes_one_table_per_chart(spark, feature_files, folder):
    result = run_exploration(spark, *feature_files, f"{folder}/out")
    assert {path.name for path in Path(folder, "out").iterdir()} == result.tables.keys()
    assert result.tables["price_density"].count() == 200
    assert "price: min 10.0000, max 30.0000, mean 15.0000" in str(result)


def test_analysis_job_outputs_match_individual_queries(spark, awkward_tables, folder):
    lake_root = restore_lake(
        spark, awkward_tables, "stored_events", "user_snapshots"
    ).root
    write_feed(load(spark, awkward_tables, "raw_events"), f"{folder}/raw")
    run_features(spark, *get_feature_input_paths(awkward_tables), f"{folder}/features")
    output_paths = [
        *analysis.run_feed_profile(
            spark, f"{folder}/raw", f"{folder}/feed", NOW, "parquet"
        ),
        *analysis.run_event_profile(
            spark, lake_root, f"{folder}/events", NOW, file_format="parquet"
        ),
        *analysis.run_snapshot_profile(
            spark, lake_root, f"{folder}/users", NOW, "parquet"
        ),
        *analysis.run_behaviour(
            spark, f"{folder}/features", f"{folder}/behaviour", "parquet"
        ),
    ]
    assert all(data_file_mtimes(output_path) for output_path in output_paths)
    for table, query_name in {
        "feed/cell_types": "profile_cell_types",
        "feed/drop_reasons": "ingest_drop_reasons",
        "feed/lateness": "event_lateness",
        "events/daily_quality": "daily_quality_metrics",
        "events/duplicates": "duplicate_events",
        "users/changes": "snapshot_changes",
        "users/without_profile": "users_without_profile",
        "users/demographics": "activity_by_demographic",
        "behaviour/users": "user_features",
        "behaviour/interactions": "user_product_interactions",
        "behaviour/funnel": "intent_funnel",
    }.items():
        expected = run_sql(awkward_tables, SQL[query_name])
        assert_same_table(spark.read.parquet(f"{folder}/{table}"), expected)


def test_end_to_end_run_resumes_after_each_stage_failure(spark, awkward_tables, folder):
    def run_pipeline(seed: int = 1):
        source = path(awkward_tables, "raw_events")
        return end_to_end.run_end_to_end(
            spark, source, folder, NOW, seed, file_format="text"
        )

    for stage in ("run_user_profiles", "run_storage", "run_validation", "run_features"):
        previous_mtimes = data_file_mtimes(folder)
        with stopped_at(end_to_end, stage):
            run_pipeline()
        assert previous_mtimes.items() < data_file_mtimes(folder).items()
    assert_same_table(run_pipeline(), run_sql(awkward_tables, RAW_TO_FEATURES_SQL))
    with pytest.raises(ValueError, match="holds a run with another"):
        run_pipeline(seed=2)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_cli_help_lists_all_options(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    help_text = capsys.readouterr().out
    for name in list(inspect.signature(cli.COMMANDS[command]).parameters)[1:]:
        assert (
            "--every" if name == "pace" else f"--{name.replace('_', '-')}"
        ) in help_text


def test_cli_commands_chain_from_ingestion_to_models(
    spark, configure, deliveries, folder, capsys
):
    # The CLI sets the session time zone; this restores the test time zone on teardown.
    configure({"spark.sql.session.timeZone": "UTC"})
    for command in [
        f"ingest --source {deliveries} --output @/clean --as-of 2025-02-01T00:00Z",
        f"users --source {deliveries} --output @/users",
        "store --events @/clean --users @/users --lake @/lake --snapshot-date 2025-02-01",
        "validate --lake @/lake --output @/valid",
        "features --events @/valid/events --products @/valid/products --output @/features",
        "related --events @/valid/events --output @/related",
        "nearest --features @/features --output @/nearest",
        "segments --features @/features --output @/segments",
        "stream-events --source @/clean --table @/streamed --checkpoint @/progress",
    ]:
        assert cli.main(command.replace("@", folder).split()) == 0
    assert "rows_written=2" in capsys.readouterr().out
    assert values(spark.read.parquet(f"{folder}/nearest"), "neighbor_id") == [
        "p1",
        "p2",
    ]
    assert values(spark.read.parquet(f"{folder}/streamed"), "product_id") == [
        "p1",
        "p2",
    ]
    assert (
        cli.main(f"report --results {folder}/absent --output {folder}/report".split())
        == 1
    )

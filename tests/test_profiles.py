"""Test synthetic user profile generation."""

import re
from collections import Counter
from datetime import date

import numpy as np
import pytest

from clickmill.operators.profiles import (
    build_user_profiles,
    generate_synthetic_profiles,
)
from clickmill.queries import ingestion, streams
from clickmill.schemas import USER_SCHEMA
from tests.builders import table, values
from tests.compare import assert_same_table, run_sql

TODAY = date(2025, 2, 1)


@pytest.fixture(scope="module")
def profiles(spark) -> list[dict]:
    profiles_df = generate_synthetic_profiles(spark.range(-3000, 3000), 1, TODAY)
    assert profiles_df.schema.simpleString() == USER_SCHEMA.simpleString()
    return profiles_df.toArrow().to_pylist()


def leaf_values(value) -> list:
    if not isinstance(value, dict):
        return [value]
    return [leaf for field in value.values() for leaf in leaf_values(field)]


def test_every_profile_is_consistent(profiles):
    for profile in profiles:
        assert None not in leaf_values(profile)
        age_days = (TODAY - date.fromisoformat(profile["birth_date"])).days
        assert 6570 <= age_days <= 29200 and profile["age"] == age_days // 365
        first = profile["first_name"].lower()
        last = profile["last_name"].lower()
        assert re.fullmatch(rf"{first}{last}[1-9]\d{{0,2}}", profile["username"])
        assert profile["email"] == f"{first}.{last}@example.com"
        assert profile["password"] == profile["username"] + "pass"
        assert profile["username"] in profile["image"] and profile["maiden_name"] == ""
        for name, (lower, upper) in {"height": (150, 200), "weight": (45, 120)}.items():
            assert lower <= profile[name] <= upper and profile[name] == round(
                profile[name], 2
            )
        for address in (profile["address"], profile["company"]["address"]):
            assert address["state_code"] == address["state"][:2].upper()
            assert abs(address["coordinates"]["lat"]) <= 90
            assert abs(address["coordinates"]["lng"]) <= 180
        assert re.fullmatch(r"\d{16}", profile["bank"]["card_number"])
        assert re.fullmatch(r"[A-Z]{2}\d{27}", profile["bank"]["iban"])
        assert re.fullmatch(r"([0-9a-f]{2}:){5}[0-9a-f]{2}", profile["mac_address"])
        assert re.fullmatch(r"0x[0-9a-f]{40}", profile["crypto"]["wallet"])
        assert re.fullmatch(r"\+\d{1,3} \d{3}-\d{3}-\d{4}", profile["phone"])


def test_values_are_uniformly_distributed_and_uncorrelated(profiles):
    group_counts = Counter((profile["gender"], profile["role"]) for profile in profiles)
    assert len(group_counts) == 6 and all(
        880 < size < 1120 for size in group_counts.values()
    )
    samples = [
        [p["id"], p["age"], p["height"], p["weight"]]
        + [entity["address"]["coordinates"]["lat"] for entity in (p, p["company"])]
        for p in profiles
    ]
    assert np.abs(np.corrcoef(np.transpose(samples)) - np.eye(6)).max() < 0.06


def test_profile_depends_only_on_seed_and_id(spark, profiles):
    raw_ids_df = table(spark, "user_id string", ("7",), ("07",), ("guest",), (None,))
    same_seed, other_seed = (
        build_user_profiles(raw_ids_df, seed, TODAY).toArrow() for seed in (1, 2)
    )
    assert same_seed.to_pylist() == [
        profile for profile in profiles if profile["id"] == 7
    ]
    assert other_seed["ssn"] != same_seed["ssn"]


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_batch_and_streaming_profiles_match_for_all_users(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    batch_df = ingestion.build_user_profiles(spark, tables_dir)
    expected_ids = run_sql(tables_dir, ingestion.DISTINCT_USER_IDS_SQL)[
        "id"
    ].to_pylist()
    assert values(batch_df, "id") == sorted(expected_ids)
    assert_same_table(streams.stream_refresh_users(spark, tables_dir), batch_df)

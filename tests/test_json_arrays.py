"""Tests for parallel reads of JSON arrays in any layout. Profiles and malformed data are synthetic."""

import json
import random

import pytest

from clickmill.operators.documents import parse_profiles
from clickmill.schemas import USER_COLUMNS
from clickmill.sources.json_files import read_arrays, read_documents, read_users_json
from tests.builders import values, write_file
from tests.compare import assert_same_table
from tests.work import measure


def test_split_read_matches_whole_file_read(spark, configure, folder):
    rng = random.Random(0)

    def random_string() -> str:
        return "".join(rng.choices('{}[]"\\,\né', k=rng.randint(0, 12)))

    def random_element(user_id: int):
        profile = {
            "id": user_id,
            "first_name": random_string(),
            "hair": {"type": random_string()},
            random_string(): [{}, []],
        }
        return rng.choice([profile] * 8 + [None, 5, random_string(), [profile], {}])

    for indent in (None, 1, 4):
        elements = [*map(random_element, range(150)), {"last_name": "}" * 3000}, 7]
        write_file(
            f"{folder}/{indent}.json", json.dumps(elements, indent=indent), end=""
        )
    write_file(f"{folder}/empty.json", " [ ] ")
    configure({"spark.sql.files.maxPartitionBytes": 1500})
    expected_df = parse_profiles(read_documents(spark, folder)).select(*USER_COLUMNS)
    assert expected_df.count() > 250
    assert_same_table(read_users_json(spark, folder, "arrays"), expected_df)


def test_large_array_is_read_without_task_skew_or_oversized_rows(
    spark, configure, folder
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    write_file(f"{folder}/users.json", json.dumps([{"id": n} for n in range(12_000)]))
    bodies = []
    metrics = measure(
        spark, lambda: bodies.extend(values(read_arrays(spark, folder), "body"))
    )
    user_ids = [item["id"] for body in bodies for item in json.loads(body) if item]
    assert sorted(user_ids) == list(range(12_000))
    assert max(map(len, bodies)) < 30 and metrics.skewed_rows < 4000


@pytest.mark.parametrize(
    "text",
    ['[{"id": 1}', '[{"id": 1', '{"error": 1}\n', '[{"id": 1} {"id": 2}]', "[{}] [{}]"],
)
def test_read_fails_on_malformed_array(spark, folder, text):
    write_file(f"{folder}/good.json", '[{"id": 1}]')
    write_file(f"{folder}/bad.json", text, end="")
    with pytest.raises(Exception, match="Not a JSON array.*bad.json"):
        read_users_json(spark, folder, "arrays").collect()

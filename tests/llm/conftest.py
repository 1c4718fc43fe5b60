import pytest
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and auto-broadcast joins so small inputs span several tasks."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 4,
        }
    )


@pytest.fixture
def no_python(monkeypatch):
    """Fail if a Python UDF is created for any plan, including eagerly executed ones."""
    monkeypatch.setattr(
        UserDefinedFunction, "__init__", lambda *_, **__: pytest.fail("Python")
    )

"""Spark settings that force small test inputs through the code paths used for large inputs."""

import pytest

from rulesieve.operators.distribution import BROADCAST_BYTES, ROWS_PER_TASK
from rulesieve.session import session_settings


@pytest.fixture
def as_if_large(spark):
    settings = {
        BROADCAST_BYTES[0]: "200",
        ROWS_PER_TASK[0]: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield

"""Fixtures for the corpus operators. Set the TOKENIZER_DIR environment variable to the tokenizer directory."""

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from tallyhouse.operators import skew
from tallyhouse.session import session_settings
from tests.llm.corpus import documents, edge_case_documents, with_clashing_columns

hypothesis_settings.register_profile(
    "steady", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
hypothesis_settings.load_profile("steady")


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, edge_case_documents()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the query plans used for large inputs: salted and shuffle joins, with no partition coalescing."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "3"}):
        yield

import pytest

from martforge.operators import joins


@pytest.fixture
def unshared(settings, salting, monkeypatch):
    """Force large-table code paths: salted shuffle joins with no partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

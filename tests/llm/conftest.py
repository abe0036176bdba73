import os

import pytest

from starlens.operators import lookups


@pytest.fixture(scope="session")
def small_sample(sample):
    """Path to a dataset with a few hundred documents."""
    return os.path.join(os.path.dirname(sample), "sf0.001")


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins to exercise the join plans used for large tables."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

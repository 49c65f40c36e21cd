"""Shared fixtures for the test suite."""

import hypothesis
import pytest

from segmentry.operators.sizes import BROADCAST_BYTES_KEY
from segmentry.sources.literal import literal_table
from tests.event_log import recorded
from tests.messy_tables import generate_messy_tables
from tests.support import sample_source, start_session, write_source

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
hypothesis.settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory taking a schema and rows. Single-column rows may be scalars."""

    def create_df(schema, rows):
        return literal_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings):
    """Disable size-based broadcast joins."""
    settings({BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def scalable_plans(spark):
    """Fail if any executed plan has a cross or nested loop join, exact percentile or Python UDF."""
    with recorded(spark) as metrics:
        yield
    assert not metrics.unscalable_steps | metrics.python_steps


@pytest.fixture(scope="session")
def sample():
    """Sample tables with more rows than the k-means coreset size."""
    return sample_source("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Small source tables with many missing values, ties, duplicates and edge cases."""
    return write_source(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(params=["sample", "messy"])
def any_source(request):
    """Parametrize a test over the sample and messy source tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Empty source tables."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    """A fresh output directory for a job."""
    return str(tmp_path / "target")

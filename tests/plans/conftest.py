"""Check every query plan a job executes in these tests, including intermediate plans."""

import pytest


@pytest.fixture(autouse=True)
def check_every_plan(scalable_plans):
    """Enable the query plan scalability check for each test."""

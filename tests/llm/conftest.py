"""Spark settings for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use just enough shuffle partitions to expose partition-dependent results; more are slower."""
    configure({"spark.sql.shuffle.partitions": "3"})

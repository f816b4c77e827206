"""Tests that published catalog tables and views are readable from another Spark session."""

from datetime import date
from uuid import uuid4

import pytest

from tests.support import to_sorted_tuples
from vitrine.cli import main
from vitrine.defaults import AS_OF
from vitrine.models import staging
from vitrine.plans import queries
from vitrine.plans.catalog import describe_catalog, publish_catalog
from vitrine.schemas import LISTINGS


@pytest.fixture
def namespace() -> str:
    return f"shows_{uuid4().hex[:8]}"


def test_cli_publishes_empty_store(spark, store, namespace):
    assert main(["init", store.root, "--namespace", namespace], spark) == 0
    assert (
        spark.newSession().table(f"{namespace}_raw.running_listings").columns
        == LISTINGS.columns
    )
    assert (
        main(
            ["publish", store.root, "--namespace", namespace, "--as-of", str(AS_OF)],
            spark,
        )
        == 0
    )
    catalog_df = describe_catalog(spark.newSession(), namespace)
    assert (
        to_sorted_tuples(catalog_df.drop("model"))
        == [("table", 0, 0)] * 4 + [("view", 0, 0)] * 4
    )


def test_rejects_invalid_namespace(store):
    with pytest.raises(ValueError, match="plain name"):
        publish_catalog(store, "two words", AS_OF)

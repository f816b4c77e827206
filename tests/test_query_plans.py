"""Test physical plan properties that query results on small data would not reveal."""

import re

import pytest

from vitrine.load.batches import read_pending_rows
from vitrine.load.upserts import build_listing_changes
from vitrine.queries import all_queries
from vitrine.schemas import BATCH_LISTINGS, LISTINGS
from vitrine.sources.tables import read_table

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys, distributed):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["stage_listings", "stage_prices", "stage_stats", "running_listings"]
)
def test_staging_has_no_shuffles_or_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["parse_summaries", "parse_places", "flatten_price_groups", "parse_best_prices"],
)
def test_feed_queries_push_down_filter_parse_once_and_shuffle_once(plan_of, name):
    plan = plan_of(name)
    assert "EqualTo(feed," in plan
    assert len(re.findall(r"regexp_replace\(body", plan)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_max_by" in plan


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("weekly_top_climbers"))
    assert "TakeOrderedAndProject" in plan_of("top_weekly")


@pytest.mark.parametrize(
    "name",
    "rank_movement price_versions price_option_changes price_cut_rank_effect audience_as_of audience_shift".split(),
)
def test_time_series_queries_have_one_shuffle_and_no_joins(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "Join" not in plan


def test_build_listing_changes_shuffles_incoming_rows_once(
    spark, sample_dir, capsys, distributed
):
    existing = read_table(spark, sample_dir, LISTINGS)
    incoming = read_pending_rows(spark, sample_dir, BATCH_LISTINGS)
    build_listing_changes(existing, incoming).explain("formatted")
    # The second shuffle is for the existing table's ids and coordinates.
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 2
    )

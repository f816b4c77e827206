"""Accuracy tests for ML models and approximate queries on held-out data."""

import statistics
import unicodedata
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import concat, expr, lit

from tests.support import assert_same_rows, run_sql, create_table_df, to_sorted_tuples
from vitrine.analytics import queries as analytics
from vitrine.analytics.shows import (
    MATCH_WEIGHTS,
    match_features,
    match_similar_listings,
)
from vitrine.defaults import FORECAST_CUTOFF
from vitrine.learning import attributes, audiences, forecast, queries, themes
from vitrine.operators.rows import union_by_name
from vitrine.schemas import DAY, HISTORY, ID, LISTINGS, STATS
from vitrine.sources.scratch import get_shared_folder
from vitrine.sources.tables import read_table
from vitrine.statements import build_statement

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])


def read_latest_profiles(data_dir, where="true") -> dict[str, np.ndarray]:
    sql = f"""
        SELECT exhibition_id, arg_max([*COLUMNS('_rate$')], snapshot_date)
        FROM ({build_statement("rated_stats")}) WHERE {where} GROUP BY exhibition_id"""
    return {
        listing_id: np.array([float(rate or 0) for rate in rates])
        for listing_id, rates in run_sql(sql, data_dir)[1]
    }


@PARAMETRIZE_DATASETS
def test_price_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT date_trunc('month', snapshot_date)::DATE, location, flatten(list(paid)) AS prices
        FROM ({build_statement("priced_history")}) JOIN ({build_statement("listing_segments")}) USING (exhibition_id)
        GROUP BY ALL HAVING len(prices) > 0"""
    groups = {
        (month, location): np.array(prices)
        for month, location, prices in run_sql(sql, data_dir)[1]
    }
    rows = analytics.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        prices = groups[row.month_start, row.location]
        assert row.price_count == len(prices)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in prices
            assert (prices < estimate).sum() <= (quantile + 0.01) * len(prices) + 1
            assert (prices <= estimate).sum() >= (quantile - 0.01) * len(prices) - 1


@PARAMETRIZE_DATASETS
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT DISTINCT location, snapshot_date, count(*) OVER (PARTITION BY location, snapshot_date),
            count(DISTINCT exhibition_id) OVER (PARTITION BY location ORDER BY snapshot_date RANGE 27 PRECEDING)
        FROM raw_exhibition_history JOIN ({build_statement("listing_segments")}) USING (exhibition_id)"""
    expected = {tuple(key): reach for *key, reach in run_sql(sql, data_dir)[1]}
    estimates = {
        tuple(key): reach
        for *key, reach in analytics.approx_listing_reach(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


@PARAMETRIZE_DATASETS
def test_similar_audiences_approximate_exact_nearest_neighbors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = read_latest_profiles(
        data_dir,
        "exhibition_id IN (SELECT exhibition_id FROM raw_exhibitions WHERE is_active)",
    )
    vectors = np.array(list(profiles.values()))
    rows = queries.similar_audiences(spark, data_dir).collect()
    assert Counter(row[ID] for row in rows) == dict.fromkeys(profiles, 5)
    hits = 0
    for row in rows:
        assert row.distance == pytest.approx(
            np.linalg.norm(profiles[row[ID]] - profiles[row.neighbor_id])
        )
        hits += (
            row.distance
            <= np.sort(np.linalg.norm(vectors - profiles[row[ID]], axis=1))[5] + 1e-9
        )
    assert hits >= 0.9 * len(rows)


def test_audience_segments_explain_variance_and_are_deterministic(spark, sample_dir):
    stats_df = read_table(spark, sample_dir, STATS)
    profiles = np.array(list(read_latest_profiles(sample_dir).values()))
    segments = to_sorted_tuples(audiences.audience_segments(stats_df))
    assert len(segments) == len(profiles) and {
        segment for _, _, segment, _ in segments
    } == {0, 1, 2, 3}
    assert (
        sum(distance**2 for *_, distance in segments)
        <= 0.45 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert (
        to_sorted_tuples(audiences.audience_segments(stats_df.repartition(5)))
        == segments
    )


def test_fewer_distinct_profiles_than_clusters_get_one_segment_each(spark):
    rows = [
        {ID: str(n), DAY: FORECAST_CUTOFF, "male_rate": 90 if n else 10}
        for n in range(200)
    ]
    segments_df = audiences.audience_segments(
        create_table_df(spark, STATS, [*rows, {ID: "unrated", DAY: FORECAST_CUTOFF}])
    )
    assert Counter(to_sorted_tuples(segments_df, "segment", "distance")) == {
        (0, 0): 1,
        (1, 0): 199,
    }


def test_category_prediction_beats_majority_baseline_without_label_leakage(
    spark, sample_dir
):
    listings_df = read_table(spark, sample_dir, LISTINGS)
    train_labels = [
        row.category
        for row in listings_df.filter(
            "is_active IS NOT TRUE AND category != ''"
        ).collect()
    ]
    predictions_df = attributes.predict_category(listings_df)
    labelled = [row for row in predictions_df.collect() if row.category]
    accuracy = statistics.mean(
        row.category == row.predicted_category for row in labelled
    )
    assert (
        accuracy
        >= statistics.mean(
            row.category == statistics.mode(train_labels) for row in labelled
        )
        + 0.15
    )
    assert all(0 <= row.confidence <= 1 for row in labelled)

    masked_df = listings_df.withColumn(
        "category", expr("IF(is_active, 'hidden', category)")
    )
    masked_predictions_df = attributes.predict_category(masked_df)
    assert_same_rows(
        masked_predictions_df.drop("category").collect(),
        predictions_df.drop("category").collect(),
    )


def test_attribute_models_fit_one_example_and_return_null_without_training_data(spark):
    active_row = {ID: "new", "title": "unseen", "category": "unseen", "is_active": True}
    train_row = {
        ID: "old",
        "title": "",
        "category": "회화",
        "prices_raw": [{"price": 9000}],
    }
    combined_df = create_table_df(spark, LISTINGS, [active_row, train_row])
    active_df = create_table_df(spark, LISTINGS, [active_row])
    assert to_sorted_tuples(attributes.predict_category(combined_df)) == [
        ("new", "unseen", "회화", 1)
    ]
    assert to_sorted_tuples(attributes.estimate_entry_price(combined_df)) == [
        ("new", None, pytest.approx(9000))
    ]
    assert to_sorted_tuples(attributes.predict_category(active_df)) == [
        ("new", "unseen", None, None)
    ]
    assert to_sorted_tuples(attributes.estimate_entry_price(active_df)) == [
        ("new", None, None)
    ]


def test_rare_value_of_high_cardinality_feature_affects_price_estimate(spark):
    def make_listing(listing_id, genre, price):
        return {ID: str(listing_id), "genre": genre, "prices_raw": [{"price": price}]}

    train_rows = [
        *(make_listing(n, f"genre {n // 2}", 10_000) for n in range(2 * 1100)),
        make_listing(-1, "rare", 90_000),
    ]
    active_rows = [
        {ID: genre, "genre": genre, "is_active": True} for genre in ("rare", "unseen")
    ]
    estimates_df = attributes.estimate_entry_price(
        create_table_df(spark, LISTINGS, train_rows + active_rows)
    )
    estimates = dict(to_sorted_tuples(estimates_df, ID, "estimated_price"))
    assert estimates["rare"] > 1.2 * estimates["unseen"]


def test_category_scores_match_naive_bayes_and_rare_token_determines_label(spark):
    train_examples = [("sea", "blue wave"), ("sea", "blue"), ("sky", "blue kite")]
    rows = [
        {ID: str(n), "category": category, "title": title}
        for n, (category, title) in enumerate(train_examples)
    ]
    rows.append({ID: "new", "title": "Kite kite unseen", "is_active": True})
    sea_score = 2 * 0.1 / (3 + 0.4)
    sky_score = 1 * 1.1 / (2 + 0.4)
    predictions = to_sorted_tuples(
        attributes.predict_category(create_table_df(spark, LISTINGS, rows))
    )
    assert predictions == [
        ("new", None, "sky", pytest.approx(sky_score / (sea_score + sky_score)))
    ]


@pytest.mark.parametrize("examples", [1, 49, 50])
def test_forecast_fits_regardless_of_training_set_size(spark, examples):
    ranks = {FORECAST_CUTOFF - timedelta(7): 1, FORECAST_CUTOFF: 2}
    rows = [
        {ID: str(n), DAY: day, "week_rank": (n + 1) * rank}
        for n in range(examples)
        for day, rank in ranks.items()
    ]
    forecasts = forecast.forecast_week_rank(
        create_table_df(spark, HISTORY, rows), FORECAST_CUTOFF
    ).collect()
    assert [row.forecast_rank / row.cutoff_rank for row in forecasts] == pytest.approx(
        [2] * examples
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    [metrics] = queries.backtest_rank_forecast(spark, sample_dir).collect()
    assert metrics.listing_count >= 100 and metrics.error_ratio <= 0.9

    forecasts_df = queries.forecast_week_rank(spark, sample_dir)
    ratios = [
        row.forecast_rank / row.actual_rank
        for row in forecasts_df.collect()
        if (row.actual_rank or 0) > 0
    ]
    assert metrics.forecast_error == pytest.approx(np.abs(np.log(ratios)).mean())
    train_df = read_table(spark, sample_dir, HISTORY).filter(
        f"{DAY} <= '{FORECAST_CUTOFF}'"
    )
    train_only_forecasts_df = forecast.forecast_week_rank(train_df, FORECAST_CUTOFF)
    assert_same_rows(
        train_only_forecasts_df.drop("actual_rank").collect(),
        forecasts_df.drop("actual_rank").collect(),
    )


@pytest.mark.parametrize("days", [1, 100])
def test_constant_rank_history_forecasts_same_rank(spark, days):
    rows = [
        {ID: "a", DAY: FORECAST_CUTOFF - timedelta(days_ago), "week_rank": 7}
        for days_ago in range(days)
    ]
    forecasts_df = forecast.forecast_week_rank(
        create_table_df(spark, HISTORY, rows), FORECAST_CUTOFF
    )
    assert to_sorted_tuples(forecasts_df) == [("a", 7, pytest.approx(7), None)]


def test_matches_title_variants_but_not_unrelated_listings(spark):
    # These titles are synthetic.
    titles = {
        "a1": "루나베르: 빛과 물결의 정원",
        "a2": "[얼리버드] 빛과 물결의정원 - 루나베르 (연장)",
        "a3": unicodedata.normalize("NFD", "루나베르 빛과 물결의 정원展"),
        "b1": "Tolvane Paper Worlds",
        "b2": "TOLVANE: paper world",
        "c1": "코미라스: 밤의 정원",
        "d1": "[준비 중]",
        "d2": "[준비 중]",
    }
    listings_df = create_table_df(
        spark,
        LISTINGS,
        [{ID: key, "title": title, "venue": key} for key, title in titles.items()],
    )
    pairs = set(to_sorted_tuples(match_similar_listings(listings_df), ID, "match_id"))
    assert pairs == {("a2", "a1"), ("a3", "a1"), ("a3", "a2"), ("b2", "b1")}


def test_finds_match_when_lower_id_non_match_shares_all_buckets(spark):
    # These listings are synthetic.
    show = {
        "title": "루나베르 정원",
        "venue": "한빛 미술관",
        "notice": "빛과 물결을 담은 그림 백 점",
    }
    rows = [
        {ID: "0", "title": show["title"]},
        {ID: "1", **show},
        {ID: "2", **show, "venue": "한빛 미술관 별관"},
    ]
    assert to_sorted_tuples(
        match_similar_listings(create_table_df(spark, LISTINGS, rows), 0.9),
        ID,
        "match_id",
    ) == [("2", "1")]


@pytest.mark.parametrize(("crowd_size", "recall"), [(256, 0.97), (8, 0.9)])
def test_match_scores_and_recall_against_brute_force(
    spark, sample_dir, crowd_size, recall
):
    reworded_df = spark.read.parquet(
        f"{sample_dir}/reworded_listings.parquet"
    ).withColumnRenamed("listing_no", ID)
    listings_df = union_by_name(
        [
            read_table(spark, sample_dir, LISTINGS),
            reworded_df.withColumn(ID, concat(lit("r"), ID)),
        ]
    )
    features = {
        row[ID]: {name: set(row[name]) for name in MATCH_WEIGHTS}
        for row in match_features(listings_df).collect()
    }

    def score_pair(left, right):
        jaccard_scores = (
            len(left[name] & right[name]) / max(len(left[name] | right[name]), 1)
            for name in MATCH_WEIGHTS
        )
        return sum(
            weight * score
            for weight, score in zip(MATCH_WEIGHTS.values(), jaccard_scores)
        )

    matches = match_similar_listings(listings_df, crowd_size=crowd_size).collect()
    assert all(
        row.score
        == pytest.approx(
            score_pair(features[row[ID]], features[row.match_id]), abs=1e-6
        )
        for row in matches
    )
    deduplicated_ids = sorted(
        set(features) - {row[ID] for row in matches if row.is_copy}, reverse=True
    )
    expected = {
        pair
        for pair in combinations(deduplicated_ids, 2)
        if score_pair(*map(features.get, pair)) >= 0.7
    }
    assert len(expected) > 100 and len(
        expected & {(row[ID], row.match_id) for row in matches}
    ) >= recall * len(expected)


def test_misspelled_title_matches_every_listing_in_large_title_group(spark):
    # These listings are synthetic.
    rows = [
        {
            ID: f"{n:04d}",
            "title": "루나베르 빛과 물결의 정원",
            "venue": chr(ord("가") + n),
        }
        for n in range(2000)
    ]
    rows.append({ID: "typo", "title": "루나베르 빛과 물결의 정윈"})
    matches_df = match_similar_listings(create_table_df(spark, LISTINGS, rows))
    assert dict(matches_df.groupBy(ID).count().collect()) == {"typo": 2000} | {
        f"{n:04d}": n for n in range(1, 2000)
    }


def test_matches_are_independent_of_bucket_size_threshold(spark):
    # These listings are synthetic.
    titles = [
        "빛의 정원 " + "".join(Random(n).choices("가나다라마바사아", k=n % 9))
        for n in range(120)
    ]
    rows = [
        {ID: str(n), "title": title, "venue": "한빛", "notice": "연작 전시"}
        for n, title in enumerate(titles)
    ]
    listings_df = create_table_df(spark, LISTINGS, rows)
    baseline = to_sorted_tuples(match_similar_listings(listings_df))
    assert (
        len(baseline) > 500
        and to_sorted_tuples(match_similar_listings(listings_df, crowd_size=4))
        == baseline
    )


def test_rejected_candidate_pairs_are_not_left_on_disk(spark):
    # These titles are synthetic. Any two share half of their character bigrams.
    names = [
        "".join(chr(ord("가") + n + offset) for offset in range(3)) for n in range(1000)
    ]
    listings_df = create_table_df(
        spark, LISTINGS, [{ID: name, "title": f"{name} Edition"} for name in names]
    )
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(scratch_dir.rglob("part-*"))
    matches_df = match_similar_listings(listings_df)
    assert matches_df.count() == 0
    assert sum(
        path.stat().st_size
        for path in set(scratch_dir.rglob("part-*")) - existing_files
    ) < 1000 * len(names)


def test_exact_duplicates_produce_one_match_each(spark):
    duplicates_df = create_table_df(
        spark, LISTINGS, [{ID: f"{n:03d}", "title": "같은 전시"} for n in range(300)]
    )
    assert (
        to_sorted_tuples(match_similar_listings(duplicates_df), "match_id")
        == [("000",)] * 299
    )


def test_lda_fits_all_listings_and_recovers_synthetic_seasonal_themes(
    spark, monkeypatch
):
    original_fit, fit_calls = themes.LDA.fit, []

    def spy_fit(estimator, df):
        fit_calls.append((estimator.getSubsamplingRate(), df.count()))
        return original_fit(estimator, df)

    monkeypatch.setattr(themes.LDA, "fit", spy_fit)
    rng = Random(1)
    topics = {
        date(2025, 6, 1): [
            f"sea{first}{second}" for first in "abcdef" for second in "abcdefghij"
        ],
        date(2025, 12, 1): [
            f"ice{first}{second}" for first in "abcdef" for second in "abcdefghij"
        ],
    }
    season_starts = {str(n): list(topics)[n % 2] for n in range(400)}
    notices = {
        key: " ".join(rng.sample(topics[day], 8)) for key, day in season_starts.items()
    }
    listings = [
        {ID: key, "title": "show", "notice": notice} for key, notice in notices.items()
    ]
    history = [
        {ID: key, DAY: day + timedelta(40)} for key, day in season_starts.items()
    ]
    themes_df = themes.seasonal_themes(
        create_table_df(spark, LISTINGS, listings),
        create_table_df(spark, HISTORY, history),
        2,
    )
    dominant_themes = themes_df.filter("listing_share > 0.9").collect()
    assert {row.season_start for row in dominant_themes} == set(topics)
    assert all(
        set(row.terms) <= set(topics[row.season_start]) for row in dominant_themes
    )
    assert fit_calls == [(1.0, len(listings))]


def test_all_themes_are_assigned_and_none_dominates(spark, sample_dir):
    assignments = (
        themes.assign_listing_themes(read_table(spark, sample_dir, LISTINGS))
        .dropna()
        .collect()
    )
    theme_counts = Counter(row.theme.number for row in assignments)
    assert len(theme_counts) == themes.NUM_THEMES and max(
        theme_counts.values()
    ) < 0.4 * len(assignments)

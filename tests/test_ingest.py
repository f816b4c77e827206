"""Test feed parsing on edge-case responses. All response bodies, including malformed ones, are synthetic."""

import json
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    NOON,
    assert_matches_sql,
    run_sql,
    create_table_df,
    to_sorted_tuples,
)
from vitrine.functions.prices import decode_options
from vitrine.ingest import crawl, details, list_pages, prices, queries
from vitrine.ingest.responses import grade_responses
from vitrine.schemas import ID, LIST_PAGES, RESPONSES, RUNS
from vitrine.statements import build_statement


def wrap_in_envelope(data: str) -> str:
    return f'{{"common": {{"message": "success"}}, "data": {data}}}'


def responses(spark, *feed_bodies):
    """Build a responses DataFrame for one request key from (feed, body) pairs in arrival order."""
    rows = [
        {
            "response_id": response_id,
            "run_id": 1,
            "feed": feed,
            "request_key": "a",
            "http_status": 200,
            "body": body,
        }
        for response_id, (feed, body) in enumerate(feed_bodies)
    ]
    return create_table_df(spark, RESPONSES, rows)


def test_classifies_response_outcomes(spark):
    cases = {
        ("summary", wrap_in_envelope('{"a": 1}')): "ok",
        ("summary", wrap_in_envelope('{"a": 1}') + "<!-- -->"): "bad_json",
        ("summary", f"[{wrap_in_envelope('{}')}]"): "bad_json",
        ("summary", '{"data": {"a": 1}}'): "refused",
        ("summary", wrap_in_envelope("[]")): "empty",
        ("summary", wrap_in_envelope("0")): "bad_shape",
        ("summary", wrap_in_envelope(json.dumps('{"a": 1}'))): "bad_shape",
        ("booking", wrap_in_envelope(json.dumps('{"a": 1}'))): "ok",
        ("booking", wrap_in_envelope(json.dumps("[1]"))): "bad_shape",
        ("best_prices", wrap_in_envelope('{"a": 1}')): "bad_shape",
        ("best_prices", wrap_in_envelope("[null]")): "ok",
        ("prices", '{"error": "busy"}'): "ok",
        ("prices", '{"common": null, "seat": {}}'): "refused",
        ("prices", " {} "): "empty",
    }
    assert {
        (row.feed, row.body): row.outcome
        for row in grade_responses(responses(spark, *cases)).collect()
    } == cases


def test_uses_latest_successful_response_despite_later_failures(spark):
    bodies = [
        wrap_in_envelope('{"placeAddress": "old"}'),
        wrap_in_envelope('{"placeAddress": "new"}'),
        wrap_in_envelope("null"),
        None,
    ]
    places_df = details.parse_places(
        responses(spark, *(("place", body) for body in bodies))
    )
    assert to_sorted_tuples(places_df, "address") == [("new",)]


def test_text_fields_preserve_numeric_literal_formatting(spark):
    body = wrap_in_envelope(
        r'{"goodsName": 1.50, "placeName" : 1e3, "genreName": -0, "playTime": "\"goodsName\": 2.0,"}'
    )
    summary_df = details.parse_summaries(responses(spark, ("summary", body)))
    assert to_sorted_tuples(summary_df, "title", "venue", "genre", "hours") == [
        ("1.50", "1e3", "-0", '"goodsName": 2.0,')
    ]


def test_price_options_preserve_document_order_and_skip_malformed_entries(spark):
    def make_items(*amounts):
        return [{"salesPrice": amount} for amount in amounts]

    seats = {
        "z": {
            "y": make_items(1, None, 0),
            "lone": make_items(9)[0],
            "b": [7, *make_items(2)],
        },
        "list": make_items(9),
        "a": {"a": make_items(3)},
    }
    prices_df = prices.price_rows(
        prices.parse_price_lists(responses(spark, ("prices", json.dumps(seats))))
    )
    assert to_sorted_tuples(
        prices_df, "option_no", "seat_grade_name", "price_type_name", "sales_price"
    ) == [
        (1, "z", "y", 1),
        (2, "z", "y", 0),
        (3, "z", "b", 2),
        (4, "a", "a", 3),
    ]


def test_duplicate_price_grade_keeps_first_position_and_last_value(spark):
    items = [
        {"priceGrade": grade, "discountRate": rate}
        for grade, rate in [("A", 0), ("B", 30), ("A", 20)]
    ]
    best_prices_df = prices.parse_best_prices(
        responses(spark, ("best_prices", wrap_in_envelope(json.dumps(items))))
    )
    assert to_sorted_tuples(best_prices_df.drop("run_id", ID)) == [
        ("A", 1, 0, 20, 20),
        ("B", 2, 0, 30, 20),
    ]


def test_pagination_stops_at_first_invalid_page_or_page_limit(spark):
    fetches = [
        (1, '[{"goodsCode": 1}]'),
        (2, "[{}]"),
        (2, "[]"),
        (3, '{"list": {"goodsCode": 3}}'),
        (4, "[{}]"),
    ]
    rows = [
        {
            "response_id": response_id,
            "run_id": 1,
            "list_id": 1,
            "page_no": page_no,
            "http_status": 200,
            "body": body,
        }
        for response_id, (page_no, body) in enumerate(fetches)
    ]
    pages_df = create_table_df(spark, LIST_PAGES, rows)
    assert to_sorted_tuples(
        list_pages.select_usable_pages(pages_df), "page_no", "response_id"
    ) == [(1, 0), (2, 1)]
    assert to_sorted_tuples(
        list_pages.select_usable_pages(pages_df, page_limit=1), "page_no"
    ) == [(1,)]


def test_nested_options_match_sql_and_serialized_json(spark, messy_dir):
    nested_df = queries.nest_price_options(spark, messy_dir)
    assert_matches_sql(
        nested_df.drop("prices_json"), build_statement("option_arrays"), messy_dir
    )
    assert nested_df.filter(
        ~decode_options(col("prices_json")).eqNullSafe(col("prices_raw"))
    ).isEmpty()


def test_crawled_stats_match_sql_and_preserve_raw_payload(spark, messy_dir):
    stats_df = queries.crawl_batch_stats(spark, messy_dir)
    assert_matches_sql(
        stats_df.drop("stats_raw"), build_statement("booking_rates"), messy_dir
    )

    graded_sql = build_statement("graded_responses")
    payloads_sql = f"SELECT run_id, request_key, payload FROM ({graded_sql}) WHERE is_chosen AND feed = 'booking'"
    payloads = {
        (run_id, key): json.loads(payload)
        for run_id, key, payload in run_sql(payloads_sql, messy_dir)[1]
    }
    for row in stats_df.collect():
        assert json.loads(row.stats_raw) == payloads[row.run_id, row[ID]]
        assert "\\u" not in row.stats_raw


def create_feeds(spark, responses_df, path, partition=None):
    """Write the responses to Parquet and return feeds for a single run that lists the ID "a"."""
    responses_df.write.parquet(str(path), partitionBy=partition)
    page = {
        "response_id": 0,
        "run_id": 1,
        "list_id": 1,
        "page_no": 1,
        "http_status": 200,
    }
    return crawl.Feeds(
        create_table_df(spark, RUNS, [{"run_id": 1, "run_ts": NOON}]),
        create_table_df(
            spark,
            LIST_PAGES,
            [page | {"body": '[{"goodsCode": "a", "goodsName": "listed"}]'}],
        ),
        spark.read.schema(RESPONSES.schema).parquet(str(path)),
    )


@pytest.mark.parametrize("partition", [None, "feed"])
def test_each_batch_parser_scans_only_its_feed_partition(
    spark, store, tmp_path, monkeypatch, partition
):
    responses_df = responses(
        spark,
        ("summary", wrap_in_envelope('{"goodsName": "전시", "placeCode": "a"}')),
        ("summary", None),
        ("place", wrap_in_envelope('{"placeAddress": "here"}')),
        ("prices", '{"seat": {"kind": [{"priceGrade": "g", "salesPrice": 80}]}}'),
        ("best_prices", wrap_in_envelope('[{"priceGrade": "g", "originPrice": 100}]')),
        ("booking", wrap_in_envelope('{"ageGender": {"maleRate": 40}}')),
        ("booking", "{broken"),
        *(
            (feed, wrap_in_envelope('{"goodsName": "stray"}'))
            for feed in (None, "", "Summary", "a/b")
        ),
    )
    null_key_df = responses_df.withColumn("request_key", lit(None).cast("string"))
    feeds = create_feeds(
        spark,
        responses_df.union(responses_df).union(null_key_df),
        tmp_path / "landed",
        partition,
    )
    scanned_files = set()
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def spy_grade_responses(df):
        scanned_files.update(
            Path(unquote(path).removeprefix("file://")) for path in df.inputFiles()
        )
        return grade_responses(df)

    monkeypatch.setattr("vitrine.ingest.responses.grade_responses", spy_grade_responses)
    batch = crawl.build_batch(store, feeds)
    assert to_sorted_tuples(batch.listings, ID, "title", "address") == [
        ("a", "전시", "here")
    ]
    assert to_sorted_tuples(batch.prices, ID, "sales_price", "origin_price") == [
        ("a", 80, 100)
    ]
    assert to_sorted_tuples(batch.stats, ID, "male_rate") == [("a", 40)]
    assert scanned_files and all(
        file.parent.name.startswith("feed=") for file in scanned_files
    )
    # Input partitioned by feed is read in place and retained; otherwise a temporary copy is read, then deleted.
    assert {
        (file.is_relative_to(tmp_path), file.exists()) for file in scanned_files
    } == {(bool(partition),) * 2}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_batch_without_known_feeds_retains_listed_items(spark, store, tmp_path):
    batch = crawl.build_batch(
        store,
        create_feeds(spark, responses(spark, ("other", "{}")), tmp_path / "landed"),
    )
    assert to_sorted_tuples(batch.listings, ID, "title") == [("a", "listed")]
    assert batch.prices.isEmpty() and batch.stats.isEmpty()

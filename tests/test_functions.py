"""Test column functions against hand-computed results. All text, including malformed input, is synthetic."""

import json
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_micros

from tests.support import evaluate_expression, create_df, plain
from vitrine.functions import (
    audience,
    dates,
    listings,
    prices,
    regions,
    similarity,
    text,
)
from vitrine.functions import json_values as J

TEXT_CASES = {
    text.clean_title: {
        "[얼리버드] 빛의 정원": "빛의 정원",
        "［단독］[특가] 빛의 정원": "[특가] 빛의 정원",
        "빛의 정원 [앵콜]": "빛의 정원 [앵콜]",
        "　【연\n장] 정원 ": "정원 ",
        "[닫히지 않음": "[닫히지 않음",
    },
    text.title_key: {"[특가] 빛  SHOW\n": "빛show", "É": "É", "[준비 중]": ""},
    text.clean_hours: {
        "<b>관람시간</b>: 10:00 - 18:00 ※ 월요일 휴관": "10:00 18:00",
        "관람시간 09:00\n[운영 시간] 11:00~19:00": "11:00~19:00",
        "▶ 평일&nbsp;10:00-18:00 (입장 17:00)": "평일 10:00-18:00 (입장 17:00)",
        "평일\n주말": "평일\n주말",
        "a - - b": "a - b",
        "※ 휴관": "",
        None: None,
    },
    text.clean_notice: {
        "ABOUT｜Exhibition ［안내］ 요금: 15,000원": "요금  15 000원",
        "[안내] A&AMP;B": "[안내] A&AMP;B",
        "<p>About|Exhibition": "About|Exhibition",
        "\n※▶ 끝 ": "\n  끝",
        None: None,
    },
    text.split_blurb: {
        "[전시개요]<br>관람시간: 10시<br/>주차 불가<br>관람시간 11시": (
            "11시",
            "주차 불가",
        ),
        "관람시간<br>10시<BR>마감": (None, "관람시간\n10시마감"),
        "　관람시간　낮  같음\r\n같음": ("낮", "같음\n같음"),
        "관람시간:": (":", None),
        "": (None, None),
        None: (None, None),
    },
    regions.classify_region: {
        "부산 중구": "서울",
        "경기도 광주시": "경기",
        "태안군": "충남",
        "Unknown St": None,
        None: None,
    },
    dates.compact_date: {
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(
            ["20260229", "20260615\n", "00000101", "２０２６０６１５", "2026-06-15", ""]
        ),
    },
    dates.compact_minute: {
        "202603080230": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(["202606152400", "202606151060", " 202606151000", "20260615"]),
    },
    dates.iso_date: {
        "2026-06-15": date(2026, 6, 15),
        **dict.fromkeys(["2026-6-15", "2026-06-31", "2026-06-15T00"]),
    },
    dates.iso_timestamp: {
        "2026-06-15T06:00:00.5": datetime(2026, 6, 15, 6, 0, 0, 500000),
        **dict.fromkeys(["2026-06-15T06:00:00+09:00", "2026", "now"]),
    },
    similarity.letter_pairs: {
        "빛의 정원!": ("빛의", "의정", "정원"),
        "Aa a": ("aa",),
        "빛": ("빛",),
        "…": (),
    },
}

# JSON inputs and expected values for each reader. A None input represents a missing field.
JSON_CASES = {
    J.text: {None: "", "null": None, '"a"': "a", "12": "12"},
    J.identifier: {
        '"007"': "007",
        '"0"': "0",
        "7": "7",
        "1" * 25: "1" * 25,
        **dict.fromkeys(["0", '""', "7.0", "true"]),
    },
    J.rank: {
        "3.7": 3,
        "-3.7": -3,
        "0.5": 0,
        '"0"': 0,
        '" 4 "': 4,
        **dict.fromkeys(["0", '"3.7"', "2147483648", "true"]),
    },
    J.measurement: {
        "37.5": 37.5,
        '"37.5"': 37.5,
        '"0"': 0.0,
        **dict.fromkeys(["0", "0.0", '"NaN"', '"1d"', "true"]),
    },
    J.amount: {
        "0": 0,
        '"900"': 900,
        **dict.fromkeys(["900.0", "9e2", '" 900"', "2147483648", "null"]),
    },
    J.percentage: {
        "0": 0.0,
        '"12.5"': 12.5,
        "2e1": 20.0,
        **dict.fromkeys(['"12%"', "false", "[1]"]),
    },
    J.type_name: {
        "null": "null",
        "true": "boolean",
        "1e3": "number",
        '"1"': "string",
        "[]": "array",
        "{}": "object",
    },
}


@pytest.mark.parametrize("rule", TEXT_CASES, ids=lambda rule: rule.__name__)
def test_text_functions(spark, rule):
    cases = TEXT_CASES[rule]
    assert (
        dict(zip(cases, plain(evaluate_expression(spark, rule(col("v")), cases))))
        == cases
    )


@pytest.mark.parametrize("reader", JSON_CASES, ids=lambda reader: reader.__name__)
def test_json_readers(spark, reader):
    cases = JSON_CASES[reader]
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, reader(J.parse_document(col("v"))), cases),
            )
        )
        == cases
    )


def test_parse_document_requires_single_well_formed_json_value(spark):
    malformed = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{1: 2}",
        '{"a": "1}',
    ]
    malformed += ['"a\tb"', "{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": 01}']
    valid = ["{}", " \n[1]\t", '{"a": 1, "a": 2}', "null"]
    is_valid = evaluate_expression(
        spark, J.parse_document(col("v")).isNotNull(), malformed + valid
    )
    assert is_valid == [False] * len(malformed) + [True] * len(valid)


def test_parse_document_matches_strict_parser_on_fuzzed_json(spark):
    def parse_strict(document):
        try:
            return [json.loads(document, parse_constant=int)]
        except ValueError:
            return None

    def mutate(document):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(document))
            document = (
                document[:pos]
                + rng.choice(["", *'"\\|:,{}[]0-.e \n'])
                + document[pos + rng.randrange(3) :]
            )
        return document

    rng = Random(1)
    value = {
        "빛|": ["🎟", '"|1|"', "\\", "\\uD83C\\uDF9F", "", -1.5e-9, 10**30, None],
        "": {"1": True, "x": []},
    }
    documents = [
        mutate(json.dumps(value, ensure_ascii=rng.random() < 0.5)) for _ in range(5000)
    ]
    round_tripped = evaluate_expression(
        spark, J.to_json(J.parse_document(col("v"))), documents
    )
    for document, result in zip(documents, round_tripped):
        expected = parse_strict(document)
        assert (result is None) == (expected is None), document
        has_lone_surrogate = re.search(
            "[\ud800-\udfff]", json.dumps(expected, ensure_ascii=False)
        )
        assert (
            result is None or has_lone_surrogate or parse_strict(result) == expected
        ), document


def test_duplicate_json_key_uses_last_value(spark):
    field = J.members(J.parse_document(col("v")), "a")["a"]
    assert evaluate_expression(
        spark, J.text(field), ['{"a": 1, "A": 3, "a": 2}', '{"A": 3}']
    ) == ["2", ""]


def test_parses_long_escaped_string_without_truncation(spark):
    value = '"\\\n' * 300_000
    documents = [json.dumps(value), json.dumps(value)[:-1]]
    assert evaluate_expression(
        spark, J.string(J.parse_document(col("v"))), documents
    ) == [value, None]


def test_clean_hours_handles_long_input(spark):
    hours = "안내 " * 200_000 + "관람시간: 10시" + " " * 500_000 + "~ 18시"
    assert evaluate_expression(spark, text.clean_hours(col("v")), [hours]) == [
        "10시 ~ 18시"
    ]


def test_classify_region_accepts_custom_rules(spark):
    rules = {"south": ("a.b",), "north": ()}
    assert evaluate_expression(
        spark, regions.classify_region(col("v"), rules), ["north a.b", "north axb"]
    ) == ["south", "north"]


def test_price_band_lower_bound_is_inclusive(spark):
    bands = evaluate_expression(
        spark,
        prices.price_band(col("v")),
        [None, 9999, 10000, 29999, 30000, 50000],
        "int",
    )
    assert bands == [
        "가격 미정",
        "1만원 미만",
        "1만~2만원",
        "2만~3만원",
        "3만~5만원",
        "5만원 이상",
    ]


def test_discount_metrics(spark):
    cases = {
        ("기본가", 20000, 25000, 20): (20000, False, 0, 0),
        ("기본가할인", 10000, 15000, 0): (15000, True, 5000, Decimal("33.3")),
        ("기본가할인", 10002, 0, 20): (12503, True, 2501, 20),
        ("기본가할인", 8000, 8000, 20): (8000, True, 2000, 20),
        ("기본가할인", 8000, 0, 0): (None, True, None, None),
        ("기본가할인", 8000, 0, 100): (None, True, None, 100),
        (None, 8000, 10000, 0): (10000, False, 2000, 20),
    }
    df = create_df(
        spark,
        "price_type_name string, sales_price int, origin_price int, discount_rate decimal(5,2)",
        cases,
    )
    assert (
        dict(
            zip(cases, plain(df.select(*prices.discount_metrics().values()).collect()))
        )
        == cases
    )


def test_imputes_list_price_with_half_even_rounding(spark):
    cases = {
        (10002, 0, 20.0, 30.0): (12502, 20.0),
        (8000, 0, None, 20.0): (10000, 20.0),
        (8000, 0, -1.0, 0.0): (0, -1.0),
        (8000, None, 20.0, 0.0): (None, 20.0),
        (8000, 9000, 0.0, 20.0): (9000, 0.0),
        (8000, 0, 100.0, None): (None, 100.0),
        (2_000_000_000, 0, 50.0, None): (None, 50.0),
        (0, 0, 0.0, 20.0): (0, 0.0),
    }
    df = create_df(spark, "sales int, origin int, rate double, fallback double", cases)
    imputed_df = df.select(*prices.impute_discount(*map(col, df.columns)))
    assert dict(zip(cases, plain(imputed_df.collect()))) == cases


def test_lifecycle_columns_on_end_date(spark):
    today = date(2026, 6, 15)
    past_date = date(2026, 6, 1)
    rows = [
        (True, past_date, today),
        (None, past_date, today),
        (True, today, past_date),
        (True, None, None),
    ]
    df = create_df(spark, "is_active boolean, start_date date, end_date date", rows)
    assert plain(df.select(*listings.lifecycle_columns(today).values()).collect()) == (
        (14, True, False, 0),
        (14, False, False, 0),
        (-14, False, True, None),
        (None, False, False, None),
    )


def test_top_category_breaks_ties_by_label_order(spark):
    rates_df = create_df(
        spark,
        "a decimal(5,2), b decimal(5,2), c decimal(5,2)",
        [(None,) * 3, (1, 5, 5), (-1, None, 0)],
    )
    labels_df = rates_df.select(audience.top_category({"A": "a", "B": "b", "C": "c"}))
    assert [row[0] for row in labels_df.collect()] == ["A", "B", "B"]


def test_event_time_ignores_daylight_saving(spark):
    timestamps = [datetime(2026, 3, 8, 2, 30, 0, 1), datetime(2026, 11, 1, 1, 30)]
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert (
        evaluate_expression(
            spark,
            unix_micros(dates.as_event_time(col("v"))),
            timestamps,
            "timestamp_ntz",
        )
        == expected
    )


def test_duplicate_json_key_keeps_first_position_and_last_value(spark):
    [pairs] = evaluate_expression(
        spark, J.entries(J.parse_document(col("v"))), ['{"a": "x", "b": "y", "a": "z"}']
    )
    assert plain(pairs) == (("|a", "|z"), ("|b", "|y"))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.integers(-(2**31), 2**31 - 1)),
        max_size=10,
    )
)
def test_price_options_round_trip_through_json(spark, entries):
    null_fields = dict.fromkeys(("type", "seat_grade", "origin_price"))
    options = [
        {"name": name, "price": price, **null_fields, "discount_rate": 12.5}
        for name, price in [*entries, ("빛 🎟", 0)]
    ]
    [encoded] = evaluate_expression(
        spark,
        prices.encode_options(prices.decode_options(col("v"))),
        [json.dumps(options)],
    )
    assert json.loads(encoded) == options
    assert "빛 🎟" in encoded

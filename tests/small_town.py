"""A dataset small enough to verify by hand: five stored listings, two pending batches and one landed crawl.

All data is synthetic.
"""

import json
from datetime import date, datetime

from tests.support import NOON
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    BATCH_STATS,
    HISTORY,
    LIST_PAGES,
    LISTINGS,
    PRICES,
    RESPONSES,
    RUNS,
    STATS,
)

MAY_31 = date(2026, 5, 31)


def june(day: int) -> date:
    return date(2026, 6, day)


def _rows(columns: str, *rows: tuple, **common_fields: object) -> list[dict]:
    return [dict(zip(columns.split(), row)) | common_fields for row in rows]


def _make_price_options(**prices: int) -> list[dict]:
    return [{"name": name, "price": price} for name, price in prices.items()]


_DISCOUNTED_OPTIONS = _rows(
    "type price", ("기본", 10_000), ("조기할인", 8001), name="adult"
)
_RELOCATED_LISTING = ("[특가] Alpha", "Annex", "서울", "art", "2026-06-10")

_LIST_ITEMS = _rows(
    "goodsCode goodsName regionName venueName startDate weekRank",
    ("P", "Listed", "경기", "List Hall", "20260601", 7),
    ("Q", "Second", "제주", "부산 갤러리"),
    ("R", "Third", "강원"),
    ("P", "Again"),
)
_PRICE_OPTIONS = [
    {"priceGrade": "a", "salesPrice": 8000, "originPrice": 9000, "discountRate": 5},
    {"priceGrade": "b", "salesPrice": 10_002},
    {"priceGrade": "c", "salesPrice": 5000, "originPrice": None},
    {"priceGrade": "d", "salesPrice": 100, "discountRate": 100},
]
_SUMMARY = {
    "goodsName": "",
    "placeName": "Summary Hall",
    "placeCode": "1",
    "playEndDate": "20260701",
    "weekRank": 3,
}
_DETAIL_RESPONSES = [
    ("summary", "P", 200, _SUMMARY),
    ("summary", "Q", 200, {"goodsName": "Summed", "placeCode": "2", "weekRank": "4"}),
    ("summary", "R", 500, {"goodsName": "Failed"}),
    ("summary", "R", 500, {"goodsName": "Failed"}),
    ("summary", "X", 200, {"goodsName": None}),
    ("place", "1", 200, {"placeAddress": "서울 종로구", "latitude": 37.5}),
    ("place", "2", 200, {"placeAddress": "Nowhere"}),
    ("prices", "P", 200, {"R석": {"할인": _PRICE_OPTIONS}}),
    ("prices", "X", 200, {"R석": {"할인": _PRICE_OPTIONS}}),
    (
        "best_prices",
        "P",
        200,
        _rows(
            "priceGrade discountRate originPrice",
            ("a", 50, 1),
            ("z", 20),
            ("a", 0, 10_000),
        ),
    ),
    ("booking", "Q", 200, {"ageGender": {"maleRate": 40}}),
    ("booking", "X", 200, {"ageGender": {"maleRate": 60}}),
]

TABLES = {
    LISTINGS: _rows(
        "exhibition_id title venue location category is_active start_date end_date week_rank prices_raw",
        (
            "A",
            "[특가] Alpha",
            "Hall",
            "서울",
            "art",
            True,
            june(10),
            june(20),
            2,
            _DISCOUNTED_OPTIONS,
        ),
        (
            "B",
            "Beta",
            "Hall",
            "서울",
            "art",
            True,
            june(12),
            june(13),
            1,
            _make_price_options(adult=20_000),
        ),
        ("C", "Gamma", "", None, "", True, june(15), june(15), None, None),
        ("D", "Delta", "Hall", "기타", None, True, june(25), june(26), 2, []),
        (
            "E",
            "Gone",
            None,
            "서울",
            "photo",
            False,
            june(14),
            june(30),
            1,
            _make_price_options(adult=5000),
        ),
        updated_at=NOON,
    ),
    PRICES: _rows(
        "exhibition_id price_grade price_grade_name price_type_name sales_price origin_price discount_rate",
        ("A", "1", "adult", "기본", 10_000, 0, 0),
        ("A", "2", "adult", "조기할인", 8001, 10_000, 0),
        ("A", "3", "child", "조기할인", 5000, 0, 50),
        ("A", "4", "baby", "기본", 0, 0, 0),
        ("B", "1", "adult", "조기할인", 18_000, 20_000, 10),
        ("C", "1", "adult", "조기할인", 7000, 0, None),
        ("Z", None, None, None, 1),
        ("Z", None, None, None, None),
        crawled_at=NOON,
    ),
    STATS: _rows(
        "exhibition_id snapshot_date age10_rate age20_rate age30_rate age50_rate male_rate female_rate",
        ("A", june(1), 60, 40, None, None, 70, 30),
        ("A", june(8), None, 80, 20, None, None, 45),
        ("A", june(9)),
        ("B", june(1), None, None, None, 100, 50, 50),
        ("E", june(1), 100),
        crawled_at=NOON,
    ),
    HISTORY: _rows(
        "exhibition_id snapshot_date week_rank day_rank prices_raw",
        ("A", MAY_31, 20, 10, _make_price_options(adult=100)),
        ("A", june(1), 12, 20, _make_price_options(adult=100)),
        ("A", june(2), 5, 6, _make_price_options(adult=80, child=50)),
        ("A", june(8), None, 2, None),
        ("A", june(9), 3, 1, _make_price_options(adult=100)),
        ("B", june(1), 9),
        ("B", june(2), 2),
        ("B", june(8), 1),
        ("E", MAY_31, 4),
        ("E", june(2), 30),
        crawled_at=NOON,
    ),
    RUNS: _rows(
        "run_id as_of run_ts status",
        (1, june(16), datetime(2026, 6, 16, 6), "parsed"),
        (2, june(17), datetime(2026, 6, 17, 6), "parsed"),
        (10, june(18), datetime(2026, 6, 18, 6), "landed"),
    ),
    BATCH_LISTINGS: _rows(
        "seq run_id exhibition_id title venue location category start_date end_date",
        (1, 1, "A", *_RELOCATED_LISTING, "2026-06-20"),
        (2, 1, "N", "New"),
        (3, 2, "A", "Overruled", "", "부산"),
        (4, 2, "A", *_RELOCATED_LISTING, "2026-02-30"),
        (5, 2, "N", "Newer"),
    ),
    BATCH_PRICES: _rows(
        "seq run_id exhibition_id price_grade sales_price",
        (1, 1, "A", "5", 1),
        (2, 1, "Y", "1", 1),
    ),
    BATCH_STATS: _rows("seq run_id exhibition_id male_rate", (1, 1, "A", 55.0)),
    LIST_PAGES: _rows(
        "response_id run_id list_id page_no http_status body",
        (1, 10, 1, 1, 200, json.dumps(_LIST_ITEMS)),
    ),
    RESPONSES: _rows(
        "response_id feed request_key http_status body",
        *(
            (
                response_id,
                feed,
                request_key,
                status,
                json.dumps({"common": {"message": "success"}, "data": data}),
            )
            for response_id, (feed, request_key, status, data) in enumerate(
                _DETAIL_RESPONSES
            )
        ),
        run_id=10,
        fetched_at=NOON,
        landed_at=NOON,
    ),
}

"""Generate small input tables from edge-case values. All data is synthetic, including the corrupted text."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from vitrine import schemas
from vitrine.schemas import ID, RANKS, RATES, Table

HOT_KEY = "hot"
STORED_IDS = [
    HOT_KEY,
    "007",
    "7",
    "A",
    "a",
    " a",
    "😀",
    "ｚ",
    *(f"n{i}" for i in range(40)),
]
IDS = [*STORED_IDS, *(f"new{i}" for i in range(8))]

DAYS = [
    date(2025, 11, 30),
    date(2025, 12, 1),
    date(2026, 2, 28),
    date(2026, 5, 18),
    date(2026, 5, 19),
]
DAYS += [date(2026, 6, day) for day in (1, 2, 3, 7, 8, 9, 10, 14, 15, 16)]
PERIOD_ENDS = [None, date(2025, 12, 31), date(2026, 1, 1), date(2099, 12, 31), *DAYS]
TITLES = [
    "",
    "[준비]",
    " [특가] 빛 Show",
    "빛  SHOW",
    "［A］[B] 빛",
    "[열림",
    "É",
    "é",
    *(f"전시 {n}" for n in range(40)),
]
TEXTS = [
    None,
    "",
    "<b>관람시간</b>: 10:00 - 18:00 ※ 휴관",
    "About | exhibition\n［안내］ ▶ 1,000원",
    "- a　　b\n",
]
VENUES = [None, "", "중앙관", "중앙관", "중앙관", "중앙관 ", "제주 갤러리", "Hall"]
REGIONS = [None, "", "기타", "서울", "서울", "부산", "😀", "ｚ"]
CATEGORIES = [None, "", "회화", "회화", "사진"]
CODES = [None, "", "1", "2"]
TYPE_NAMES = [None, "정상가", "조기할인"]
PRICES = [None, -5, 0, 9999, 10000, 10002, 20000, 30000, 49999, 50000, 2**31 - 1]
RANK_VALUES = [None, None, -3, 0, 1, 1, 2, 10, 11, 65535, 65536, 2**31 - 1]
PERCENTS = [
    None,
    None,
    *map(
        Decimal,
        ("0", "0.01", "-1", "12.5", "20", "20", "33.33", "100", "150", "999.99"),
    ),
]
DOUBLES = [
    None,
    0.0,
    1.005,
    -2.675,
    20.0,
    37.12345675,
    999.994,
    999.995,
    1e12,
    float("nan"),
    float("inf"),
]
COORDINATES = [
    (None, None),
    ("37.5", None),
    ("91", "0"),
    ("90", "0"),
    ("90", "50"),
    ("89.9995", "-120"),
]
COORDINATES += [("10", "179.9995"), ("10", "-179.9995"), ("37.5000001", "127")]
COORDINATES += [
    (f"37.5{offset:03d}", "127") for offset in (0, 0, 0, 0, 17, 34, 53, 89, 91, 400)
]

# Runs 2 and 3 have the same timestamp, run 4 has no listings, and run 99 is missing from the runs table.
BATCH_RUN_SPECS = [(1, 15, 20), (3, 16, 6), (2, 16, 6), (4, 17, 6), (0, 18, 6)]
CRAWL_RUN_SPECS = [(11, 20, 6), (12, 20, 9), (13, 21, 6), (14, 22, 6)]

# Fetch timestamps cross into an hour that is skipped in time zones with daylight saving time.
FIRST_FETCH = datetime(2026, 3, 8, 1, 55)


class _RandomDataGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def id(self) -> str:
        return HOT_KEY if self.random() < 1 / 3 else self.choice(IDS)

    def some(self, **field_choices) -> dict:
        """Return a dict with a random value for each field, occasionally omitting fields."""
        return {
            name: self.choice(values)
            for name, values in field_choices.items()
            if self.random() < 0.85
        }

    def ranks(self) -> dict:
        return {name: self.choice(RANK_VALUES) for name in RANKS}

    def options(self) -> list | None:
        def make_option() -> dict:
            return self.some(
                name=CODES,
                price=PRICES,
                type=TYPE_NAMES,
                seat_grade=[None, "R"],
                origin_price=PRICES,
            )

        return self.one(
            None,
            [],
            [None],
            *([make_option() for _ in range(size)] for size in (1, 2, 3, 6, 9)),
        )

    def details(self) -> dict:
        return {
            **self.some(
                venue=VENUES,
                location=REGIONS,
                category=CATEGORIES,
                hours=TEXTS,
                notice=TEXTS,
            ),
            **self.ranks(),
            "title": self.choice(TITLES),
            "image_url": self.one(None, "", *(f"poster{i}" for i in range(60))),
            "is_active": self.one(True, True, True, False, None),
        }

    def price(self) -> dict:
        codes = self.some(
            **dict.fromkeys((*schemas.PRICE_CODES, "price_grade_name"), CODES)
        )
        return codes | self.some(
            seat_grade_name=[None, "R"],
            price_type_name=TYPE_NAMES,
            sales_price=PRICES,
            origin_price=[0, 0, *PRICES],
        )


def _generate_raw_tables(draw: _RandomDataGenerator) -> dict[Table, list[dict]]:
    base_ts = datetime(2026, 6, 1)

    def make_listing(listing_id: str) -> dict:
        latitude, longitude = (
            value and Decimal(value) for value in draw.choice(COORDINATES)
        )
        return draw.details() | {
            ID: listing_id,
            "latitude": latitude,
            "longitude": longitude,
            "start_date": draw.choice(PERIOD_ENDS),
            "end_date": draw.one(
                DAYS[-1],
                DAYS[-2],
                draw.choice(PERIOD_ENDS),
                draw.choice(PERIOD_ENDS[:3]),
            ),
            "prices_raw": draw.options(),
            "crawled_at": draw.one(None, base_ts, base_ts + timedelta(1)),
            "updated_at": base_ts,
        }

    def make_snapshots() -> list[dict]:
        snapshot_keys = [
            (listing_id, day)
            for listing_id in IDS[:-4]
            for day in DAYS
            if draw.random() < 0.6
        ]
        return [
            {ID: listing_id, "snapshot_date": day, "crawled_at": base_ts}
            for listing_id, day in snapshot_keys
        ]

    return {
        schemas.LISTINGS: [make_listing(listing_id) for listing_id in STORED_IDS],
        schemas.PRICES: [
            draw.price()
            | {
                ID: draw.id(),
                "discount_rate": draw.choice(PERCENTS),
                "crawled_at": base_ts + timedelta(day_offset),
            }
            for day_offset in range(500)
        ],
        schemas.STATS: [
            row | draw.one({}, *[draw.some(**dict.fromkeys(RATES, PERCENTS))] * 3)
            for row in make_snapshots()
        ],
        schemas.HISTORY: [
            row | draw.ranks() | {"prices_raw": draw.options()}
            for row in make_snapshots()
        ],
    }


def _generate_batch_tables(draw: _RandomDataGenerator) -> dict[Table, list[dict]]:
    def add_keys_and_duplicates(rows: list[dict], run_ids: list[int]) -> list[dict]:
        listing_ids = [None, "", "x" * 51, *(draw.id() for _ in range(60))]
        rows = [
            row | {"run_id": draw.choice(run_ids), ID: draw.choice(listing_ids)}
            for row in rows
        ]
        return [
            row | {"seq": seq} for seq, row in enumerate(rows + rows[:10], start=-20)
        ]

    def make_listing() -> dict:
        dates = [
            None,
            "",
            "2026-06-15",
            "2024-02-29",
            "2026-02-29",
            "2026-6-1",
            "20260615",
            "2026-06-15 ",
        ]
        options = [option for option in draw.options() or [] if option]
        out_of_range_option = '[{"price": 1e12, "discount_rate": 1.005}]'
        return draw.details() | draw.some(
            title=[None, "😀" * 500, "가" * 501, *TITLES[:6]],
            start_date=dates,
            end_date=dates,
            latitude=DOUBLES,
            longitude=DOUBLES,
            prices_raw=[
                "",
                "{}",
                "[{",
                "[] x",
                out_of_range_option,
                *[json.dumps(options)] * 4,
            ],
            crawled_at=["soon", "2026-06-15T06:00:00", "2026-06-15T06:00:00.123456"],
        )

    def make_price() -> dict:
        return draw.price() | draw.some(discount_rate=DOUBLES)

    def make_audience_stats() -> dict:
        return draw.some(**dict.fromkeys(RATES, DOUBLES))

    listing_run_ids = [0, 1, 2, 3, 11, 99]
    return {
        schemas.BATCH_LISTINGS: add_keys_and_duplicates(
            [make_listing() for _ in range(200)], listing_run_ids
        ),
        schemas.BATCH_PRICES: add_keys_and_duplicates(
            [make_price() for _ in range(400)], [4, *listing_run_ids]
        ),
        schemas.BATCH_STATS: add_keys_and_duplicates(
            [make_audience_stats() for _ in range(150)], [4, *listing_run_ids]
        ),
    }


def _generate_feed_tables(draw: _RandomDataGenerator) -> dict[Table, list[dict]]:
    texts = [None, "", "빛 🎟", 'say "hi"', 12, *VENUES[2:]]
    dates = [None, "", "20260615", "20260616", "20260230", 20260615, "2026061"]
    ranks = [None, "", 0, "0", 3, "3", " 4 ", 3.7, "3.7", -2, 0.5, 2**31, True, [1]]
    numbers = [None, "", 0, 0.0, "0", 37.5, "37.5", "n/a", True, {}]
    amounts = [None, 0, 0, 0, 8000, 10002, "9000", 9000.5, "free", 2**31 - 1, 2**31]
    rates = [None, 0, 0, 20, "12.5", 100, 150, -5, 1000.004]
    image_urls = [None, "", "//img/a.jpg", "http://img/b.jpg"]
    grades = [None, "", "A", "B", 1]

    def make_list_item() -> object:
        field_choices = dict.fromkeys(
            ("goodsName", "venueName", "ageLimit", "subCategoryName"), texts
        )
        field_choices |= {
            "imageUrl": image_urls,
            "posterImageUrl": image_urls,
            "startDate": dates,
            "endDate": dates,
        }
        codes = [None, "", 0, 7, 1.5, *(draw.id() for _ in range(20))]
        return draw.one(
            None,
            "x",
            *[
                draw.some(
                    goodsCode=codes, regionName=REGIONS, weekRank=ranks, **field_choices
                )
            ]
            * 10,
        )

    def make_option() -> object:
        codes = dict.fromkeys(
            ("seatGrade", "priceGrade", "priceGradeName", "priceTypeCode"), grades
        )
        return draw.one(
            5,
            *[
                draw.some(
                    salesPrice=amounts, originPrice=amounts, discountRate=rates, **codes
                )
            ]
            * 9,
        )

    def make_seat_prices() -> object:
        options_by_type = {
            name: draw.one(
                None, make_option(), *[[make_option() for _ in range(4)]] * 3
            )
            for name in ("정상가", "a.할인", "")
        }
        return draw.one(
            None,
            [options_by_type],
            json.dumps(options_by_type),
            options_by_type,
            options_by_type,
            options_by_type,
        )

    def make_payload(feed: str) -> object:
        if feed == "summary":
            text_fields = (
                "goodsName",
                "placeName",
                "genreSubName",
                "genreName",
                "viewRateName",
                "playTime",
            )
            return draw.some(
                **dict.fromkeys(text_fields, texts),
                **dict.fromkeys(("dayRank", "weekRank", "monthRank"), ranks),
                **dict.fromkeys(("playStartDate", "playEndDate"), dates),
                **dict.fromkeys(
                    ("goodsLargeImageUrl", "goodsSmallImageUrl"), image_urls
                ),
                placeCode=[None, "", HOT_KEY, HOT_KEY, "A", 7],
                saleOpenTime=["202603080230", "202606152400", 202606151000, "20260615"],
                displayTemplate=[
                    *TEXTS,
                    5,
                    "[전시개요]<br>관람시간:<br /> 주차 관람시간\r\n",
                ],
            )
        if feed == "place":
            return draw.some(
                placeAddress=[None, "", "부산 중구", "Unknown St"],
                latitude=numbers,
                longitude=numbers,
            )
        if feed == "prices":
            return {name: make_seat_prices() for name in ("입장권", "R석", "data")}
        if feed == "best_prices":
            return [make_option() for _ in range(6)]
        demographics = draw.some(
            **dict.fromkeys(
                ("age10Rate", "age30Rate", "age50Rate", "maleRate", "femaleRate"),
                numbers,
            )
        )
        booking = draw.some(
            ageGender=[demographics, demographics, demographics, None, [demographics]],
            notice=texts,
        ) | {"partial": False}
        return draw.one(booking, json.dumps(booking))

    def make_detail_body(feed: str) -> object:
        data = draw.one(None, "", {}, [], 0, "text", [1], *[make_payload(feed)] * 20)
        common = draw.one(
            None, {}, {"message": "SUCCESS"}, *[{"message": "success"}] * 20
        )
        return (
            data
            if draw.random() < (0.4 if feed == "prices" else 0.03)
            else {"common": common, "data": data}
        )

    def make_page_body(run_id: int) -> object:
        items = [make_list_item() for _ in range(0 if run_id == 13 else 5)]
        return draw.one(
            items,
            {"list": items},
            {"list": [], "data": {"list": items}},
            {"data": {"list": items}},
        )

    def simulate_landing(rows: list[dict]) -> list[dict]:
        for response_id, row in enumerate(draw.sample(rows, len(rows))):
            body_json = json.dumps(row["body"], ensure_ascii=draw.random() < 0.3)
            fetched_at = FIRST_FETCH + timedelta(
                row["run_id"] - 11, draw.randrange(24) * 60 + draw.one(0, 0, 1e-6)
            )
            row.update(
                response_id=response_id,
                http_status=draw.one(None, 400, 429, 500, 399, *[200] * 30),
                body=draw.one(
                    None,
                    body_json[:-1],
                    body_json + "}",
                    *[f" \n{body_json}\t", body_json] * 20,
                ),
                fetched_at=fetched_at,
                landed_at=fetched_at
                + timedelta(
                    seconds=draw.one(0, 1, 1, 1, 600, 601, 86400, 86401, 300000)
                ),
            )
        return rows + draw.sample(rows, 20)

    run_ids = [11, 12, 13, 14, 15]
    pages = [
        {
            "run_id": run_id,
            "list_id": list_id,
            "page_no": page_no,
            "body": make_page_body(run_id),
        }
        for run_id in run_ids
        for list_id in (1, 2)
        for page_no in range(13)
        for _ in range(draw.one(1, 2, 2))
    ]
    responses = [
        {
            "run_id": run_id,
            "feed": feed,
            "request_key": draw.one("", *[draw.id()] * 30),
            "body": make_detail_body(feed),
        }
        for run_id in run_ids
        for feed in ("summary", "place", "prices", "best_prices", "booking")
        for _ in range(90)
    ]
    return {
        schemas.LIST_PAGES: simulate_landing(pages),
        schemas.RESPONSES: simulate_landing(responses),
    }


def generate_messy_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate all input tables, skewed so that one listing has a third of the price rows, batch rows and responses."""
    rng = Random(seed)
    runs = [
        {
            "run_id": run_id,
            "as_of": date(2026, 6, day),
            "run_ts": datetime(2026, 6, day, hour),
            "status": status,
        }
        for status, run_specs in {
            "parsed": BATCH_RUN_SPECS,
            "landed": CRAWL_RUN_SPECS,
            "open": [(15, 23, 6)],
        }.items()
        for run_id, day, hour in run_specs
    ]
    table_groups = (
        generate(_RandomDataGenerator(rng.random()))
        for generate in (
            _generate_raw_tables,
            _generate_batch_tables,
            _generate_feed_tables,
        )
    )
    return {schemas.RUNS: runs} | {
        table: rows for group in table_groups for table, rows in group.items()
    }

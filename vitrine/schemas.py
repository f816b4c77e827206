"""Table definitions for landed responses, parsed batches and the four raw tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
RATE = DecimalType(5, 2)
SHARE = DecimalType(4, 1)
COORDINATE = DecimalType(10, 7)

ID = "exhibition_id"
DAY = "snapshot_date"
MONTH = "month"
RANKS = ("day_rank", "week_rank", "month_rank")
AGE_RATES = ("age10_rate", "age20_rate", "age30_rate", "age40_rate", "age50_rate")
GENDER_RATES = ("male_rate", "female_rate")
RATES = AGE_RATES + GENDER_RATES
PRICE_CODES = ("seat_grade", "price_grade", "price_type_code")
RUN_ORDER = ("run_ts", "run_id")
ROW_ORDER = (*RUN_ORDER, "seq")


def struct_of(types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types, key and partition column.

    If `dated_by` is set, the partition column is derived from that column's month and is not part of the schema.
    """

    name: str
    types: dict[str, DataType]
    key: tuple[str, ...] = ()
    partition: str | None = None
    dated_by: str | None = None

    @classmethod
    def like(
        cls,
        name: str,
        schema: StructType,
        key: tuple[str, ...] = (),
        **partitioning: str | None
    ) -> "Table":
        """Define a derived table from a DataFrame schema."""
        return cls(
            name,
            {field.name: field.dataType for field in schema.toNullable()},
            key,
            **partitioning
        )

    @property
    def traced(self) -> "Table":
        """The table definition with load-order columns added. These are null for rows not written by a load."""
        return replace(
            self, types=self.types | dict(zip(ROW_ORDER, (TIMESTAMP, BIGINT, BIGINT)))
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return struct_of(self.types)


PRICE_OPTIONS = ArrayType(
    struct_of(
        {
            "name": STRING,
            "price": INT,
            "type": STRING,
            "seat_grade": STRING,
            "origin_price": INT,
            "discount_rate": RATE,
        }
    )
)

_LISTING_COLUMNS = {
    ID: STRING,
    "title": STRING,
    "venue": STRING,
    "location": STRING,
    "address": STRING,
    "longitude": COORDINATE,
    "latitude": COORDINATE,
    "start_date": DATE,
    "end_date": DATE,
    "hours": STRING,
    "age_limit": STRING,
    "category": STRING,
    "genre": STRING,
    **dict.fromkeys(RANKS, INT),
    "rank": STRING,
    "image_url": STRING,
    "detail_url": STRING,
    "notice": STRING,
    "prices_raw": PRICE_OPTIONS,
    "is_active": BOOLEAN,
    "crawled_at": TIMESTAMP,
}
_PRICE_COLUMNS = {
    ID: STRING,
    "seat_grade": STRING,
    "seat_grade_name": STRING,
    "price_grade": STRING,
    "price_grade_name": STRING,
    "price_type_code": STRING,
    "price_type_name": STRING,
    "sales_price": INT,
    "origin_price": INT,
    "discount_rate": RATE,
}
_RESPONSE_COLUMNS = {
    "http_status": INT,
    "body": STRING,
    "fetched_at": TIMESTAMP,
    "landed_at": TIMESTAMP,
}
_BATCH_ROW_COLUMNS = {"seq": BIGINT, "run_id": BIGINT}

RUNS = Table(
    "crawl_runs",
    {"run_id": BIGINT, "as_of": DATE, "run_ts": TIMESTAMP, "status": STRING},
)
LIST_PAGES = Table(
    "list_pages",
    {
        "response_id": BIGINT,
        "run_id": BIGINT,
        "list_id": BIGINT,
        "page_no": INT,
        **_RESPONSE_COLUMNS,
    },
)
RESPONSES = Table(
    "detail_responses",
    {
        "response_id": BIGINT,
        "run_id": BIGINT,
        "feed": STRING,
        "request_key": STRING,
        **_RESPONSE_COLUMNS,
    },
)

BATCH_LISTINGS = Table(
    "batch_listings",
    {
        **_BATCH_ROW_COLUMNS,
        **_LISTING_COLUMNS,
        **dict.fromkeys(("longitude", "latitude"), DOUBLE),
        **dict.fromkeys(("start_date", "end_date", "prices_raw", "crawled_at"), STRING),
    },
    key=("run_id", ID),
)
BATCH_PRICES = Table(
    "batch_prices",
    {**_BATCH_ROW_COLUMNS, **_PRICE_COLUMNS, "discount_rate": DOUBLE},
    key=("run_id", ID, *PRICE_CODES),
)
BATCH_STATS = Table(
    "batch_stats",
    {
        **_BATCH_ROW_COLUMNS,
        ID: STRING,
        **dict.fromkeys(RATES, DOUBLE),
        "stats_raw": STRING,
    },
    key=("run_id", ID),
)

# Partitioned by month of last write. Rows still on sale move to the latest partition; the rest stay in place.
LISTINGS = Table(
    "raw_exhibitions",
    {**_LISTING_COLUMNS, "updated_at": TIMESTAMP},
    key=(ID,),
    partition=MONTH,
    dated_by="updated_at",
)
PRICES = Table(
    "raw_exhibition_prices",
    {**_PRICE_COLUMNS, "crawled_at": TIMESTAMP},
    key=(ID, *PRICE_CODES),
    partition=MONTH,
    dated_by="crawled_at",
)
STATS = Table(
    "raw_exhibition_stats",
    {
        ID: STRING,
        **dict.fromkeys(RATES, RATE),
        "stats_raw": STRING,
        DAY: DATE,
        "crawled_at": TIMESTAMP,
    },
    key=(ID, DAY),
    partition=DAY,
)
HISTORY = Table(
    "raw_exhibition_history",
    {
        ID: STRING,
        **dict.fromkeys(RANKS, INT),
        "prices_raw": PRICE_OPTIONS,
        DAY: DATE,
        "crawled_at": TIMESTAMP,
    },
    key=(ID, DAY),
    partition=DAY,
)

BATCH_TABLES = (BATCH_LISTINGS, BATCH_PRICES, BATCH_STATS)
RAW_TABLES = (LISTINGS, PRICES, STATS, HISTORY)
INPUT_TABLES = (RUNS, LIST_PAGES, RESPONSES, *BATCH_TABLES, *RAW_TABLES)

# Maximum lengths of string columns, in code points.
MAX_LENGTHS = {
    **dict.fromkeys(PRICE_CODES, 20),
    **dict.fromkeys((ID, "location"), 50),
    **dict.fromkeys(
        (
            "age_limit",
            "category",
            "genre",
            "rank",
            "seat_grade_name",
            "price_type_name",
        ),
        100,
    ),
    **dict.fromkeys(("venue", "price_grade_name"), 300),
    **dict.fromkeys(("title", "address", "image_url", "detail_url"), 500),
}

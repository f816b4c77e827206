"""Column expressions for a listing's lifecycle, rank label and URLs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    lit,
    regexp_replace,
    when,
)

from vitrine.functions.dates import date_literal
from vitrine.functions.text import non_empty

# Rank label parts: the period name for each rank column, and the ordinal suffix.
_RANK_PERIODS = {"day_rank": "일간", "week_rank": "주간", "month_rank": "월간"}
_RANK_SUFFIX = "위"


def is_running(as_of: date) -> Column:
    """Check whether a listing is active and `as_of` is within its date range (inclusive). Null if unknown."""
    return col("is_active") & date_literal(as_of).between(
        col("start_date"), col("end_date")
    )


def lifecycle_columns(as_of: date) -> dict[str, Column]:
    """Return duration and status columns as of the given date. Null flags default to false."""
    days_left = datediff("end_date", date_literal(as_of))
    return {
        "duration_days": datediff("end_date", "start_date"),
        "is_currently_on": is_running(as_of).eqNullSafe(True),
        "is_ended": (days_left < 0).eqNullSafe(True),
        "days_remaining": when(days_left >= 0, days_left),
    }


def rank_label(**ranks: Column) -> Column:
    """Format the non-null ranks as a label such as '일간 1위 / 주간 2위', or return null if there are none."""
    parts = (
        concat(lit(f"{period} "), ranks[name].cast("string"), lit(_RANK_SUFFIX))
        for name, period in _RANK_PERIODS.items()
        if name in ranks
    )
    return non_empty(concat_ws(" / ", *parts))


def image_url(*candidates: Column) -> Column:
    """Return the first non-empty URL, converting protocol-relative URLs to HTTPS."""
    return regexp_replace(coalesce(*map(non_empty, candidates)), "^//", "https://")


def detail_url(listing_id: Column, site_url: str) -> Column:
    return concat(lit(f"{site_url}/contents/"), listing_id)

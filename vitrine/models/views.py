"""Spark SQL definitions of the staging models and the running view, since a catalog can only persist views as SQL.

Each returns the same rows and columns as the function of the same name in `staging`.
"""

from datetime import date

from vitrine.functions import text
from vitrine.functions.audience import AGE_GROUPS, GENDERS
from vitrine.functions.prices import DISCOUNT_MARKER
from vitrine.models.staging import LISTING_COLUMNS, PRICE_COLUMNS, STATS_COLUMNS
from vitrine.schemas import AGE_RATES, LISTINGS, PRICES, STATS


def _build_select_sql(columns: list[str], derived: dict[str, str], source: str) -> str:
    select_exprs = (
        f"{derived[name]} AS {name}" if name in derived else name for name in columns
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source}"


def _is_running_sql(day: str) -> str:
    return f"is_active AND {day} BETWEEN start_date AND end_date"


def _listing_columns(day: str) -> dict[str, str]:
    paid_prices = "filter(prices_raw.price, price -> price > 0)"
    return {
        "title_cleaned": text.cleaning_sql("title", text.TITLE_STEPS),
        "title_raw": "title",
        "duration_days": "datediff(end_date, start_date)",
        "is_currently_on": f"({_is_running_sql(day)}) <=> true",
        "is_ended": f"(end_date < {day}) <=> true",
        "days_remaining": f"IF(end_date >= {day}, datediff(end_date, {day}), NULL)",
        "hours": text.cleaning_sql("hours", text.HOURS_STEPS),
        "notice": text.cleaning_sql("notice", text.NOTICE_STEPS),
        "rank_text": "rank",
        "price_min": f"array_min({paid_prices})",
        "price_max": f"array_max({paid_prices})",
        "price_options_count": f"CAST(coalesce(array_size({paid_prices}), 0) AS BIGINT)",
        "has_discount": f"exists(prices_raw.type, kind -> contains(kind, '{DISCOUNT_MARKER}')) <=> true",
    }


def _price_columns() -> dict[str, str]:
    is_discount = f"contains(price_type_name, '{DISCOUNT_MARKER}')"
    rate = "IF(discount_rate > 0, discount_rate, NULL)"
    price_diff = "IF(origin_price > sales_price, origin_price - sales_price, NULL)"

    def ratio_sql(amount: str, factor: str, divisor: str, scale: int = 0) -> str:
        return f"round(try_divide(CAST(CAST({amount} AS BIGINT) * {factor} AS DECIMAL(24, 10)), {divisor}), {scale})"

    def metric_sql(
        undiscounted: str, stated: str, derived: str, data_type: str = "BIGINT"
    ) -> str:
        return f"CAST(IF(NOT {is_discount}, {undiscounted}, coalesce({stated}, {derived})) AS {data_type})"

    list_price = "IF(origin_price > 0, origin_price, NULL)"
    return {
        "origin_price_calc": metric_sql(
            "sales_price", list_price, ratio_sql("sales_price", "100", f"100 - {rate}")
        ),
        "is_discount": f"{is_discount} <=> true",
        "discount_amount": metric_sql(
            "0", price_diff, ratio_sql("sales_price", rate, f"100 - {rate}")
        ),
        "discount_rate_calc": metric_sql(
            "0", rate, ratio_sql(price_diff, "100", "origin_price", 1), "DECIMAL(5, 2)"
        ),
    }


def _stats_columns() -> dict[str, str]:
    def rate_or_zero_sql(rate: str) -> str:
        return f"coalesce({rate}, 0.00)"

    def top_category_sql(columns: dict[str, str]) -> str:
        branches = " ".join(
            f"WHEN {rate_or_zero_sql(rate)} THEN '{label}'"
            for label, rate in columns.items()
        )
        return f"CASE greatest({', '.join(map(rate_or_zero_sql, columns.values()))}) {branches} END"

    labels = {
        "top_age_group": top_category_sql(AGE_GROUPS),
        "gender_dominant": top_category_sql(GENDERS),
    }
    return {rate: rate_or_zero_sql(rate) for rate in AGE_RATES} | labels


def _as_of_date_sql(as_of: date | None) -> str:
    return f"DATE'{as_of}'" if as_of else "current_date()"


def running_view(raw_namespace: str, as_of: date | None) -> str:
    """Return the SQL for the running listings view. Without `as_of`, it uses the current date at query time."""
    return f"SELECT * FROM {raw_namespace}.{LISTINGS.name} WHERE {_is_running_sql(_as_of_date_sql(as_of))}"


def staging_views(raw_namespace: str, as_of: date | None) -> dict[str, str]:
    """Return the SQL for each staging model over the raw tables in `raw_namespace`."""
    paid_prices = f"{raw_namespace}.{PRICES.name} WHERE sales_price > 0"
    return {
        "stage_listings": _build_select_sql(
            LISTING_COLUMNS,
            _listing_columns(_as_of_date_sql(as_of)),
            f"{raw_namespace}.{LISTINGS.name}",
        ),
        "stage_prices": _build_select_sql(PRICE_COLUMNS, _price_columns(), paid_prices),
        "stage_stats": _build_select_sql(
            STATS_COLUMNS, _stats_columns(), f"{raw_namespace}.{STATS.name}"
        ),
    }

"""Labels for the age and gender distribution of a listing's buyers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from vitrine.schemas import AGE_RATES, GENDER_RATES, RATE, RATES

# Map each label to its rate column. Ties resolve to the first label listed.
AGE_GROUPS = dict(zip(("10대", "20대", "30대", "40대", "50대"), AGE_RATES))
GENDERS = dict(zip(("남성", "여성"), GENDER_RATES))


def rate_or_zero(rate_col: str) -> Column:
    return coalesce(col(rate_col), lit(0).cast(RATE))


def has_any_rate(rate_cols: Sequence[str] = RATES) -> Column:
    return coalesce(*rate_cols).isNotNull()


def top_category(cols_by_label: Mapping[str, str]) -> Column:
    """Return the first label with the highest rate in the row, treating null as 0."""
    rates = {label: rate_or_zero(rate_col) for label, rate_col in cols_by_label.items()}
    max_rate = greatest(*rates.values())
    return coalesce(*(when(rate == max_rate, label) for label, rate in rates.items()))


def audience_labels() -> dict[str, Column]:
    return {
        "top_age_group": top_category(AGE_GROUPS),
        "gender_dominant": top_category(GENDERS),
    }

"""Region classification for addresses and venue names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Fallback label for listings without a region.
OTHER_REGION = "기타"

# The 17 regions in order of precedence, each with additional place names to match.
REGION_KEYWORDS: Mapping[str, Sequence[str]] = {
    "서울": (
        "종로",
        "중구",
        "용산",
        "강남",
        "서초",
        "송파",
        "마포",
        "영등포",
        "이태원",
    ),
    "경기": ("수원", "성남", "용인", "고양", "부천", "안양", "화성", "일산"),
    "인천": (),
    "부산": (),
    "대구": (),
    "대전": (),
    "광주": (),
    "울산": (),
    "세종": (),
    "강원": ("춘천", "강릉"),
    "충북": ("청주",),
    "충남": ("천안", "태안"),
    "전북": ("전주", "남원"),
    "전남": ("여수", "순천"),
    "경북": ("포항", "경주"),
    "경남": ("창원", "김해"),
    "제주": (),
}


def classify_region(
    text: Column, rules: Mapping[str, Sequence[str]] = REGION_KEYWORDS
) -> Column:
    """Return the first region, in rule order, whose name or keyword occurs anywhere in the text."""
    matches = (
        when(
            text.rlike("|".join(rf"\Q{word}\E" for word in (region, *keywords))), region
        )
        for region, keywords in rules.items()
    )
    return coalesce(*matches)


def region_or_other(location: Column) -> Column:
    return coalesce(location, lit(OTHER_REGION))

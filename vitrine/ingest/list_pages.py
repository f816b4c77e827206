"""Parsers for the paginated ranking lists that a crawl uses to discover listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, max_by, nullifzero, transform, when

from vitrine.defaults import PAGE_LIMIT, SITE_URL
from vitrine.functions import json_values as J
from vitrine.functions.dates import compact_date
from vitrine.functions.listings import detail_url, image_url, rank_label
from vitrine.functions.text import non_empty
from vitrine.operators.rows import keep_first, unnest
from vitrine.schemas import ID

# JSON fields of a list item. Text fields are keyed by output column.
_TEXT_FIELDS = {
    "title": "goodsName",
    "venue": "venueName",
    "location": "regionName",
    "age_limit": "ageLimit",
    "category": "subCategoryName",
}
_OTHER_FIELDS = (
    "goodsCode",
    "imageUrl",
    "posterImageUrl",
    "startDate",
    "endDate",
    "weekRank",
)


def _extract_item_array(document: Column, wrapper: Column) -> Column:
    """Return the first non-empty array found at the document root, `list` or `data.list`."""
    candidates = array(
        document, wrapper["list"], J.members(wrapper["data"], "list")["list"]
    )
    return get(
        F.filter(candidates, lambda items: J.is_array(items) & ~J.is_empty(items)), 0
    )


def select_usable_pages(pages: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Return each list's pages before the first failed, empty or missing page, with their unparsed `items`.

    Refetched pages are deduplicated to their latest valid response.
    """
    valid_response_id = when(col("items").isNotNull(), col("response_id"))
    valid_pages = (
        pages.filter(col("page_no").between(1, page_limit) & (col("http_status") < 400))
        .withColumn("document", J.parse_document(col("body")))
        .withColumn("wrapper", J.members(col("document"), "list", "data"))
        .withColumn("items", _extract_item_array(col("document"), col("wrapper")))
        .groupBy("run_id", "list_id", "page_no")
        .agg(
            F.max(valid_response_id).alias("response_id"),
            max_by("items", valid_response_id).alias("items"),
        )
        .filter("response_id IS NOT NULL")
    )
    row_number = F.row_number().over(
        Window.partitionBy("run_id", "list_id").orderBy("page_no")
    )
    contiguous_pages = (
        valid_pages.withColumn("_so_far", row_number)
        .filter("_so_far = page_no")
        .drop("_so_far")
    )
    return contiguous_pages.withColumn("items", J.elements(col("items")))


def parse_list_items(
    pages: DataFrame, page_limit: int = PAGE_LIMIT, site_url: str = SITE_URL
) -> DataFrame:
    """Parse the usable pages into one typed row per run and listing, keeping the first occurrence."""
    item = col("item")
    text_columns = {name: J.text(item[field]) for name, field in _TEXT_FIELDS.items()}
    parsed_items = transform(
        "items", lambda value: J.members(value, *_TEXT_FIELDS.values(), *_OTHER_FIELDS)
    )
    list_items = (
        unnest(
            select_usable_pages(pages, page_limit).withColumn("items", parsed_items),
            "items",
            "position",
            "item",
        )
        .withColumn(ID, J.identifier(item["goodsCode"]))
        .filter(col(ID).isNotNull())
        .select(
            "run_id",
            ID,
            "list_id",
            "page_no",
            "position",
            text_columns["title"].alias("title"),
            text_columns["venue"].alias("venue"),
            non_empty(text_columns["location"]).alias("location"),
            image_url(
                J.string(item["imageUrl"]), J.string(item["posterImageUrl"])
            ).alias("image_url"),
            detail_url(col(ID), site_url).alias("detail_url"),
            compact_date(J.string(item["startDate"])).alias("start_date"),
            compact_date(J.string(item["endDate"])).alias("end_date"),
            rank_label(week_rank=nullifzero(J.rank(item["weekRank"]))).alias("rank"),
            text_columns["age_limit"].alias("age_limit"),
            text_columns["category"].alias("category"),
        )
    )
    return keep_first(list_items, ["run_id", ID], ["list_id", "page_no", "position"])

"""Entity resolution for shows with multiple listing IDs, such as presales, extensions and tours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    count,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
)

from vitrine.functions import similarity, text
from vitrine.operators.buckets import MAX_ALL_PAIRS_BUCKET_SIZE, find_candidate_pairs
from vitrine.operators.components import label_components
from vitrine.operators.joins import skew_join
from vitrine.schemas import ID
from vitrine.sources.scratch import checkpoint, working_table

# Weight of each field in the match score. Venue has the lowest weight because shows tour.
MATCH_WEIGHTS = {"title": 0.7, "venue": 0.1, "notice": 0.2}
MIN_MATCH_SCORE = 0.5


def _build_edges_to_min_id(listings: DataFrame, match_keys: Column) -> DataFrame:
    """Build edges from each listing to the minimum ID with the same value at the same index of `match_keys`.

    This connects a group of n listings with n - 1 edges instead of the O(n^2) needed for all pairs.
    """
    join_keys = ["place", "value"]
    exploded = checkpoint(
        listings.select(ID, posexplode(match_keys).alias(*join_keys)).filter(
            "value IS NOT NULL"
        )
    )
    min_ids = (
        exploded.groupBy(*join_keys)
        .agg(F.min(ID).alias("match_id"), count("*").alias("size"))
        .filter("size > 1")
    )
    edges = skew_join(exploded, min_ids, join_keys, "inner", spread_by=[ID])
    return edges.filter(col(ID) != col("match_id")).select(ID, "match_id")


def link_relistings(listings: DataFrame) -> DataFrame:
    """Assign each listing to a show using connected components over shared titles or poster URLs."""
    match_keys = array(
        text.non_empty(text.title_key(col("title"))), text.non_empty(col("image_url"))
    )
    periods = listings.select(ID, "start_date", "end_date")
    components = checkpoint(
        label_components(
            periods, ID, _build_edges_to_min_id(listings, match_keys), "show_id"
        )
    )
    shows = components.groupBy("show_id").agg(
        count("*").alias("show_size"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
    )
    return skew_join(components, shows, ["show_id"], "inner", spread_by=[ID]).select(
        ID, *shows.columns
    )


def match_features(listings: DataFrame) -> DataFrame:
    """Build the token sets used for matching, dropping listings without a title.

    Titles and venues use character bigrams to tolerate typos and differences in spacing or word order.
    Notices use word tokens.
    """
    normalized = listings.select(
        ID,
        *(similarity.normalize_nfkc(col(name)).alias(name) for name in MATCH_WEIGHTS),
    )
    token_sets = {
        "title": similarity.letter_pairs(text.strip_bracketed_text(col("title"))),
        "venue": similarity.letter_pairs(col("venue")),
        "notice": array_distinct(text.words(col("notice"))),
    }
    features = normalized.withColumns(
        {name: sort_array(tokens) for name, tokens in token_sets.items()}
    )
    return working_table(features).filter(array_size("title") > 0)


def match_similar_listings(
    listings: DataFrame,
    min_score: float = MIN_MATCH_SCORE,
    crowd_size: int = MAX_ALL_PAIRS_BUCKET_SIZE,
) -> DataFrame:
    """Fuzzy-match listings that are likely to be the same show, returning pairs with per-field similarities.

    Listings with identical features are deduplicated first: each duplicate is flagged `is_copy` and paired
    with its group's minimum ID, which represents the group in all other pairs. The remaining results are
    all pairs that share a title MinHash band and reach `min_score`, so n variants with the same title can
    produce n * (n - 1) / 2 rows. `crowd_size` affects only the query plan, never the result. `match_id` is
    the lower ID of each pair.
    """
    features = match_features(listings)
    duplicates = working_table(
        _build_edges_to_min_id(
            features, array(sha2(to_json(struct(*MATCH_WEIGHTS)), 256))
        )
    )
    deduplicated = features.join(duplicates, ID, "left_anti").withColumnRenamed(
        ID, "member"
    )
    bucketed = deduplicated.withColumn(
        "buckets", similarity.minhash_bands(col("title"))
    )

    # Below this title similarity, the rounded score cannot reach `min_score` even if all other fields match.
    min_title_similarity = (
        1 - (sum(MATCH_WEIGHTS.values()) - min_score + 1e-6) / MATCH_WEIGHTS["title"]
    )
    similarity_cols = [f"{name}_similarity" for name in MATCH_WEIGHTS]
    candidate_pairs = find_candidate_pairs(
        bucketed, crowd_size, min_title_similarity, "title", MATCH_WEIGHTS, min_score
    )
    fuzzy_pairs = candidate_pairs.toDF(ID, "match_id", *similarity_cols).withColumn(
        "is_copy", lit(False)
    )
    self_similarity = features.select(
        ID, *(similarity.jaccard(col(name), col(name)) for name in MATCH_WEIGHTS)
    )
    exact_pairs = skew_join(
        duplicates,
        self_similarity.toDF("match_id", *similarity_cols),
        ["match_id"],
        "inner",
        spread_by=[ID],
    )
    pairs = fuzzy_pairs.unionByName(exact_pairs.withColumn("is_copy", lit(True)))

    score = sum(
        weight * col(name)
        for name, weight in zip(similarity_cols, MATCH_WEIGHTS.values())
    )
    scored = pairs.withColumn("score", F.round(score, 6))
    return scored.filter(col("score") >= min_score).select(
        ID, "match_id", "score", *similarity_cols, "is_copy"
    )

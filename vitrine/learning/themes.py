"""Topic modeling of listing text to find recurring themes."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_union,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    sort_array,
    struct,
)

from vitrine.analytics.market import seasonal_trends
from vitrine.functions.text import strip_bracketed_text, words
from vitrine.learning.training import repartition_deterministically
from vitrine.operators.joins import broadcast_or_skew_join
from vitrine.operators.ranking import top_k_per_group
from vitrine.schemas import ID
from vitrine.sources.scratch import checkpoint

NUM_THEMES = 8
TERMS_PER_THEME = 6

# Document frequency bounds that exclude rare words and boilerplate.
MIN_DOC_FREQUENCY = 3
MAX_DOC_FREQUENCY_RATIO = 0.1

# The remaining words are hashed into NUM_FEATURES buckets. Each LDA pass reads all listings.
NUM_FEATURES = 1 << 15
LDA_PASSES = 15


def _extract_informative_words(listings: DataFrame, listing_count: int) -> DataFrame:
    """Return each listing's `words` within the document frequency bounds, omitting listings with none."""
    listing_words = array_union(
        words(strip_bracketed_text(col("title"))), words(col("notice"))
    )
    occurrences = checkpoint(
        listings.select(ID, explode(listing_words).alias("word")).filter(
            length("word") > 1
        )
    )
    max_doc_frequency = max(MAX_DOC_FREQUENCY_RATIO * listing_count, MIN_DOC_FREQUENCY)
    vocabulary = (
        occurrences.groupBy("word")
        .count()
        .filter(col("count").between(MIN_DOC_FREQUENCY, max_doc_frequency))
    )
    filtered = broadcast_or_skew_join(
        occurrences, checkpoint(vocabulary), ["word"], "left_semi", spread_by=[ID]
    )
    return filtered.groupBy(ID).agg(collect_list("word").alias("words"))


def _get_top_terms(assignments: DataFrame) -> DataFrame:
    """Return one row per theme with its top terms by document frequency."""
    counts = (
        assignments.select("number", explode("words").alias("word"))
        .groupBy("number", "word")
        .count()
    )
    top_terms = top_k_per_group(
        counts, ["number"], [desc("count"), "word"], TERMS_PER_THEME
    ).groupBy("number")
    return top_terms.agg(
        sort_array(collect_list(struct("position", "word")))["word"].alias("terms")
    )


def assign_listing_themes(
    listings: DataFrame,
    num_themes: int = NUM_THEMES,
    seed: int = 0,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Assign each listing its dominant `theme` (number and top terms) using latent Dirichlet allocation.

    Listings with no informative words get a null theme.
    """
    listing_count = listings.count()
    tokenized = repartition_deterministically(
        _extract_informative_words(listings, listing_count), ID, listing_count
    )
    if tokenized.isEmpty():
        return listings.select(
            ID, lit(None).cast("struct<number:int,terms:array<string>>").alias("theme")
        )

    vectors = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    ).transform(tokenized)
    lda = LDA(
        k=num_themes,
        seed=seed,
        maxIter=LDA_PASSES,
        subsamplingRate=1.0,
        # Weight on unused features, from random initialization or the prior, would suppress the smaller themes.
        learningOffset=1e-3,
        topicConcentration=1e-3,
        optimizeDocConcentration=False,
    )
    weights = vector_to_array(col("topicDistribution"))
    theme_number = (
        array_position(weights, array_max(weights)).cast("int").alias("number")
    )
    assignments = checkpoint(
        lda.fit(vectors).transform(vectors).select(ID, "words", theme_number)
    )
    with_terms = assignments.join(broadcast(_get_top_terms(assignments)), "number")
    return listings.select(ID).join(
        with_terms.select(ID, struct("number", "terms").alias("theme")), ID, "left"
    )


def seasonal_themes(
    listings: DataFrame, history: DataFrame, num_themes: int = NUM_THEMES
) -> DataFrame:
    """Return each theme's share of listed exhibitions per season, with their mean rank and entry price."""
    trends = seasonal_trends(
        assign_listing_themes(listings, num_themes), history, by="theme"
    )
    metric_cols = trends.drop("season_start", "theme").columns
    return trends.select(
        "season_start", col("theme.number").alias("theme"), "theme.terms", *metric_cols
    )

"""Predict categories and prices for active listings using models trained on inactive listings."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_union,
    col,
    count,
    count_distinct,
    exp,
    explode,
    lit,
    log,
    log1p,
    min_by,
    stddev_pop,
    struct,
    when,
)

from vitrine.functions.prices import lowest_price
from vitrine.functions.text import words
from vitrine.models.staging import active_listings
from vitrine.operators.joins import broadcast_or_skew_join
from vitrine.operators.rows import union_by_name
from vitrine.schemas import ID
from vitrine.sources.scratch import checkpoint, working_table

PRICE_FEATURE_COLUMNS = ("category", "genre", "location", "age_limit")

# Number of buckets for feature hashing.
_NUM_PRICE_FEATURES = 1 << 18

# Ridge penalty: a coefficient supported by this many listings is shrunk by half.
_L2_PENALTY = 5.0

# Additive smoothing pseudocount for each (category, word) pair.
_SMOOTHING = 0.1


def _filter_inactive(listings: DataFrame) -> DataFrame:
    return listings.filter("is_active IS NOT TRUE")


def _fit_naive_bayes(tokens: DataFrame) -> DataFrame:
    """Fit a naive Bayes model, returned as a DataFrame with one row per observed (category, word) pair.

    Every in-vocabulary word adds the baseline `per_word` to a category's log score, plus its own `evidence`.
    The row for the empty-string sentinel, present in every listing, holds `per_word` and the log prior.
    """
    counts = working_table(tokens.groupBy("category", "word").count())
    is_word = col("word") != ""
    (vocabulary_size,) = counts.agg(count_distinct("word")).first()
    total_word_count = F.sum(when(is_word, col("count")).otherwise(0))
    priors = counts.groupBy("category").agg(
        lit("").alias("word"),
        log(F.max("count")).alias("evidence"),
        log(_SMOOTHING / (total_word_count + _SMOOTHING * vocabulary_size)).alias(
            "per_word"
        ),
    )
    word_weights = counts.filter(is_word).select(
        "category", "word", log1p(col("count") / _SMOOTHING).alias("evidence")
    )
    # Decimal sums are exact, so identical texts get identical scores regardless of row order.
    return union_by_name([priors, word_weights]).withColumn(
        "evidence", col("evidence").cast("decimal(14,9)")
    )


def predict_category(listings: DataFrame) -> DataFrame:
    """Predict each active listing's category using naive Bayes on the distinct words in its title and notice.

    The model is a DataFrame applied with a join, so there is no limit on vocabulary size or category count.
    """
    distinct_words = array_union(words(col("title")), words(col("notice")))
    tokens = listings.select(
        ID,
        "category",
        "is_active",
        explode(array_prepend(distinct_words, "")).alias("word"),
    )
    model = _fit_naive_bayes(_filter_inactive(tokens).filter("category != ''"))
    active_tokens = active_listings(tokens).select(ID, "word")
    vocabulary = model.select("word").distinct()
    known_tokens = checkpoint(
        broadcast_or_skew_join(
            active_tokens, vocabulary, ["word"], "left_semi", spread_by=[ID]
        )
    )

    grouped = broadcast_or_skew_join(
        known_tokens, model, ["word"], "inner", spread_by=[ID]
    ).groupBy(ID, "category")
    score_terms = grouped.agg(
        F.sum("evidence").alias("evidence"), F.max("per_word").alias("per_word")
    )
    score = (col("evidence") + (col("count") - 1) * col("per_word")).alias("score")
    scores = score_terms.join(known_tokens.groupBy(ID).count(), ID).select(
        ID, "category", score
    )
    odds = scores.withColumn(
        "odds", exp(col("score") - F.max("score").over(Window.partitionBy(ID)))
    )
    predictions = odds.groupBy(ID).agg(
        min_by("category", struct(-col("score"), "category")).alias(
            "predicted_category"
        ),
        F.round(1 / F.sum("odds"), 9).alias("confidence"),
    )
    return (
        active_listings(listings).select(ID, "category").join(predictions, ID, "left")
    )


def estimate_entry_price(listings: DataFrame) -> DataFrame:
    """Estimate each active listing's entry price using ridge regression of log price on its attributes.

    Null and unseen feature values contribute nothing, so the estimate uses the remaining features.
    """
    hasher = FeatureHasher(
        inputCols=list(PRICE_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_PRICE_FEATURES,
    )
    price_min = lowest_price(col("prices_raw")).alias("price_min")
    featurized = hasher.transform(listings).select(
        ID, "is_active", "features", price_min
    )
    train_df = checkpoint(
        _filter_inactive(featurized)
        .filter("price_min IS NOT NULL")
        .withColumn("label", log("price_min"))
    )
    inference_df = active_listings(featurized)
    train_count, label_stddev = train_df.agg(count("*"), stddev_pop("label")).first()
    if not train_count:
        return inference_df.selectExpr(
            ID, "price_min", "double(NULL) AS estimated_price"
        )

    # Spark divides regParam by the label standard deviation, so scale it to compensate.
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=_L2_PENALTY * label_stddev / train_count,
        standardization=False,
    )
    predictions = regression.fit(train_df).transform(inference_df)
    return predictions.select(
        ID, "price_min", exp("prediction").alias("estimated_price")
    )

"""Predict a product's category from its name and brand.

The model is naive Bayes, stored as a table of (word, category) weights. It grows with the
vocabulary and stays distributed. Prediction joins on the word, so a product is scored only against
categories that co-occurred with its words in training.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, desc, expr

from shelfledger.functions import named
from shelfledger.functions.text import strip_accents, extract_distinct_words
from shelfledger.operators.skew import salted_join
from shelfledger.storage.scratch import materialize

# Smoothing strength: the weight of the category priors, in word occurrences. Higher values reduce
# the influence of rare words.
PRIOR_WEIGHT = 8.0

# Word prefixes are also features, so that an abbreviation such as 'Nap.' matches 'Napitak'.
STEM_LENGTH = 3

# Labelled products whose barcode ends in one of these digits are held out to measure accuracy.
DATA_SPLIT = """CASE WHEN category IS NULL OR category = '' THEN 'unlabelled'
    WHEN right(barcode, 1) IN ('0', '5') THEN 'holdout' ELSE 'train' END"""


def _extract_features(products: DataFrame) -> DataFrame:
    """Return one row per product and word. Every product, named or not, gets the empty word."""
    words = extract_distinct_words(strip_accents(concat_ws(" ", "name", "brand")))
    long_words_sql = f"filter(words, word -> length(word) > {STEM_LENGTH})"
    stems_sql = f"transform({long_words_sql}, word -> left(word, {STEM_LENGTH}))"
    return products.withColumn("words", words).selectExpr(
        "barcode",
        "data_split",
        "category",
        f"explode(array_distinct(concat(array(''), words, {stems_sql}))) AS word",
    )


def _fit_word_weights(training_data: DataFrame, num_products: int) -> DataFrame:
    """Compute the log-odds weight of each (word, category) and the category's prior, `share`.

    The empty word has zero weight and makes the majority category a candidate for every product.
    """
    counts = training_data.groupBy("word", "category").count()
    priors = counts.filter("word = ''").selectExpr(
        "category", f"count / {num_products} AS share"
    )
    majority_category = priors.orderBy(desc("share"), desc("category")).limit(1)
    weight_sql = f"ln(1 + count / ({PRIOR_WEIGHT}D * share))"
    return (
        counts.filter("word != ''")
        .join(priors, "category")
        .selectExpr("word", "category", "share", f"{weight_sql} AS weight")
        .union(majority_category.selectExpr("''", "category", "share", "0D"))
    )


def predicted_categories(products: DataFrame) -> DataFrame:
    """Return each product's `data_split`, most likely category and that category's probability."""
    products = products.withColumn("data_split", expr(DATA_SPLIT))
    features = materialize(_extract_features(products))
    is_training = "data_split = 'train'"
    weights = _fit_word_weights(
        features.filter(is_training), products.filter(is_training).count()
    )
    # Sum weights as decimals, so that row order cannot change the outcome of a near tie.
    scores = (
        salted_join(features.drop("category"), weights, ["word"], ["barcode"], "left")
        .groupBy("barcode", "data_split", "category", "share")
        .agg(*named(score="ln(share) + sum(CAST(weight AS decimal(8,5)))"))
    )
    # Subtract the best score before exponentiating to avoid overflow on long names. Categories
    # with no matching word contribute only their priors.
    normalizer_sql = (
        "sum(exp(score - best)) + greatest(1 - sum(share), 0) * exp(-max(score))"
    )
    return (
        scores.withColumn("best", expr("max(score) OVER (PARTITION BY barcode)"))
        .groupBy("barcode", "data_split")
        .agg(
            *named(
                predicted_category="max_by(category, struct(score, category))",
                confidence=f"1 / ({normalizer_sql})",
            )
        )
    )


def compute_holdout_accuracy(products: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout accuracy and the majority-class baseline."""
    per_category = (
        predictions.filter("data_split = 'holdout'")
        .join(products, "barcode")
        .groupBy("category")
        .agg(
            *named(products="count(*)", hits="count_if(predicted_category = category)")
        )
    )
    return per_category.agg(
        *named(
            held_out="coalesce(sum(products), 0)",
            accuracy="sum(hits) / sum(products)",
            majority_share="max(products) / sum(products)",
        )
    )

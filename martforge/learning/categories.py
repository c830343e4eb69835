"""Predict product categories from product text by weighted token voting.

Each token votes for the categories in which it occurs more often than expected by chance. Most
tokens are uninformative and get near-zero weights; naive Bayes would compound their noise
instead, so it performs poorly on a small catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from martforge.functions.text import ascii_lower
from martforge.operators.joins import join_lookup
from martforge.sources.scratch import materialize

# Appended to every product's tokens to count products and break ties by category size.
_BIAS_TOKEN = ""
_TIE_BREAK = 0.01
# A token's votes reach half their weight once it appears in this many products.
_SMOOTHING_PRODUCT_COUNT = 2
MIN_VOTE_WEIGHT = 0.05


def predict_categories(
    products: DataFrame,
    category_mapping: DataFrame,
    num_folds: int = 10,
    least_vote: float = MIN_VOTE_WEIGHT,
) -> DataFrame:
    """Predict each product's category from the tokens in its name and description.

    Products are hashed by id into ``num_folds`` folds and predicted out of fold. This prevents
    label leakage, so a prediction that disagrees with the label is worth reviewing.
    Vote weights below ``least_vote`` are dropped as noise.
    """
    known_categories = category_mapping.select(
        "category_id", lit(True).alias("is_labelled")
    ).distinct()
    text = ascii_lower(concat_ws(" ", "product_name", "description"))
    tokens = array_append(
        regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0), _BIAS_TOKEN
    )
    tokenized = materialize(
        join_lookup(products, known_categories, ["category_id"]).select(
            monotonically_increasing_id().alias("row_no"),
            "product_id",
            "category_id",
            isnotnull("is_labelled").alias("is_labelled"),
            pmod(xxhash64("product_id"), lit(num_folds)).cast("int").alias("fold"),
            tokens.alias("words"),
        )
    )
    vote_weights = materialize(
        _fit_vote_weights(tokenized.filter("is_labelled"), num_folds, least_vote)
    )
    group_columns = ["row_no", "product_id", "category_id", "is_labelled"]
    occurrences = tokenized.select(
        *group_columns, "fold", explode("words").alias("word")
    )
    return (
        join_lookup(occurrences, vote_weights, ["fold", "word"])
        .groupBy(*group_columns, "category")
        .agg(F.sum("vote").alias("score"))
        .groupBy(*group_columns)
        .agg(
            F.max(struct("score", "category"))["category"].alias(
                "predicted_category_id"
            )
        )
        .drop("row_no")
    )


def _fit_vote_weights(
    labelled: DataFrame, num_folds: int, least_vote: float
) -> DataFrame:
    """Fit the out-of-fold vote weights for every ``word`` and ``fold`` in a single pass.

    Weights are decimals so that their sums do not depend on the order of addition.
    """
    other_folds = array_remove(lit(list(range(num_folds))), col("fold"))
    counts = materialize(
        labelled.select(
            "fold", "category_id", explode(array_distinct("words")).alias("word")
        )
        .groupBy("fold", "word", col("category_id").alias("category"))
        .count()
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "word", "category")
        .agg(F.sum("count").alias("in_category"))
        .withColumn(
            "in_all", F.sum("in_category").over(Window.partitionBy("fold", "word"))
        )
    )
    category_count = col("in_category")
    total_count = col("in_all")
    prior = col("share")
    category_sizes = counts.filter(col("word") == _BIAS_TOKEN)
    priors = category_sizes.select(
        "fold", "category", (category_count / total_count).alias("share")
    )
    weight = (category_count - total_count * prior) / (
        total_count + _SMOOTHING_PRODUCT_COUNT
    ) + prior * _TIE_BREAK
    return (
        join_lookup(counts, priors, ["fold", "category"], "inner")
        .filter((weight >= least_vote) | (col("word") == _BIAS_TOKEN))
        .select("fold", "word", "category", weight.cast("decimal(8,6)").alias("vote"))
    )

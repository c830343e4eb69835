"""Fuzzy match customer names within each postal code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, length, lit, trim

from martforge.functions.text import ascii_lower
from martforge.operators.joins import join_skewed
from martforge.operators.similarity import find_similar_pairs
from martforge.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
# Shorter names fall within the edit distance threshold by chance.
MIN_NAME_LENGTH = 5


def normalize_name() -> Column:
    """Trim the name and lowercase its ASCII letters. Accents are preserved."""
    return ascii_lower(trim("customer_name"))


def get_name_variants(customers: DataFrame) -> DataFrame:
    """Return each customer's distinct normalized names (``text``) and postal codes (``block``)."""
    variants = customers.select(
        col("zip_code").alias("block"), normalize_name().alias("text"), "customer_id"
    )
    return variants.filter(
        (col("block") != "") & (length("text") >= MIN_NAME_LENGTH)
    ).distinct()


def find_similar_customers(
    customers: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each id pair with names at most ``max_edits`` apart, and its minimum edit distance.

    Compares distinct names rather than customers, then joins the ids onto the matching pairs.
    """
    variants = materialize(get_name_variants(customers))
    name_counts = variants.groupBy("block", "text").count()
    exact_matches = name_counts.filter(col("count") > 1).select(
        "block", "text", col("text").alias("other_text"), lit(0).alias("distance")
    )
    matches = find_similar_pairs(name_counts.drop("count"), max_edits).unionByName(
        exact_matches
    )
    left = materialize(join_skewed(variants, matches, ["block", "text"]).drop("text"))
    right = variants.toDF("block", "other_text", "other_id")
    id_columns = ("customer_id", "other_id")
    # Customers with the same name would otherwise be paired twice, once in each direction.
    is_unique_pair = expr(
        "customer_id < other_id OR distance > 0 AND customer_id != other_id"
    )
    return (
        join_skewed(left, right, ["block", "other_text"], condition=is_unique_pair)
        .groupBy(
            least(*id_columns).alias("left_id"), greatest(*id_columns).alias("right_id")
        )
        .agg(F.min("distance").alias("distance"))
    )

"""Link customers who share an email address or a phone number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    length,
    lit,
    regexp_replace,
    row_number,
    when,
)

from martforge.functions.text import ascii_lower
from martforge.operators.graphs import connected_components

# A contact shared by more customers than this is treated as a placeholder value.
MAX_CUSTOMERS_PER_CONTACT = 10
MIN_PHONE_DIGITS = 7


def normalize_email() -> Column:
    """Trim and lowercase the email, returning null if it has no @."""
    email = ascii_lower(btrim("email", lit(" \t\r\n")))
    return when(email.contains("@"), email)


def normalize_phone() -> Column:
    """Strip non-digits from the phone number, returning null if too few digits remain."""
    digits = regexp_replace("phone", "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def build_contact_edges(
    customers: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Build edges that chain the customers sharing each email or phone, in id order.

    ``max_customers + 1`` customers are enough to detect a placeholder, so no task emits more than
    that per contact. Emails contain an @ and phones do not, so their values cannot collide.
    """
    contact = explode(array_compact(array(normalize_email(), normalize_phone())))
    contact_window = Window.partitionBy("contact")
    ordered_window = contact_window.orderBy("dst")
    return (
        customers.select(contact.alias("contact"), col("customer_id").alias("dst"))
        .distinct()
        .withColumn("holder_no", row_number().over(ordered_window))
        .filter(col("holder_no") <= max_customers + 1)
        .withColumns(
            {
                "src": lag("dst").over(ordered_window),
                "holders": count("*").over(contact_window),
            }
        )
        .filter(isnotnull("src") & (col("holders") <= max_customers))
        .select("src", "dst")
    )


def group_customers(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each customer id with the smallest id and the size of its connected component."""
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    ids = customers.select("customer_id").distinct()
    return ids.join(components, "customer_id", "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )

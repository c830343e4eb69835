"""Business rules for customer segments, price tiers and order validation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Allowed order statuses. Matching is case-sensitive, so 'Cancelled' is invalid.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

# Email address format. Note that `$` allows one trailing newline.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

NO_ORDERS = "No Orders"


def customer_segment(value: Column, high: int = 1000, medium: int = 500) -> Column:
    """Map a lifetime value to a customer segment. Medium Value includes both thresholds."""
    return (
        when(value > high, "High Value")
        .when(value >= medium, "Medium Value")
        .when(value > 0, "Low Value")
        .otherwise(NO_ORDERS)
    )


def price_tier(price: Column, premium: int = 100, standard: int = 50) -> Column:
    """Map a price to a tier. Upper bounds are inclusive, and null prices map to Basic."""
    return (
        when(price > premium, "Premium")
        .when(price > standard, "Standard")
        .otherwise("Basic")
    )


def is_cancelled() -> Column:
    """Check whether the order is cancelled; false if the status is null."""
    return col("order_status").eqNullSafe("cancelled")


def valid_order_total() -> Column:
    """Return the order's net sales amount: 0 if cancelled, otherwise its total."""
    return when(is_cancelled(), lit(0).cast("decimal(10,2)")).otherwise(
        col("order_total")
    )


def has_invalid_status() -> Column:
    """Check whether the status is not in ``ORDER_STATUSES``; null if the status is null."""
    return ~col("order_status").isin(*ORDER_STATUSES)


def has_invalid_total(total_col: str = "order_total") -> Column:
    """Flag non-cancelled orders with a total <= 0; never true if the status or total is null."""
    return (col("order_status") != "cancelled") & (col(total_col) <= 0)

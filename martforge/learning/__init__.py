"""Models of customers, orders and products, trained and scored on Spark."""

"""SCD Type 2 history for customers (from full extracts) and order statuses (from the CDC log)."""

"""Warehouse models: staging views, two dimensions, the order fact table and the sales summary."""

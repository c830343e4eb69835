"""Reports on sales, customers and products."""

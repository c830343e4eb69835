"""End-to-end verification and migration pipelines across both environments."""

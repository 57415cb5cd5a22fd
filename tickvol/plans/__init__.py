"""End-to-end jobs over a dataset folder, each a function of (spark, data_dir)."""

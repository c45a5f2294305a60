"""The clinical and commute-study jobs, each a function of (spark, data_dir)."""

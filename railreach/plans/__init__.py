"""End-to-end jobs over DataFrames. ``railreach.jobs`` wraps each as a function of (spark, folder)."""

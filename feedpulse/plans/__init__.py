"""Runnable jobs over the stored logs. Each function takes (spark, data_dir)
plus keyword parameters with the production defaults, reads the tables,
writes its result tables where the job stores anything, and returns the
result as a DataFrame."""

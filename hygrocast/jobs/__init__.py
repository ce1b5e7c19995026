"""Runnable jobs: each takes ``(spark, data_dir)`` plus keyword settings and
returns a DataFrame over the tables stored in ``data_dir``."""

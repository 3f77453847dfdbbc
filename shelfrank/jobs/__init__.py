"""Job entry points taking (spark, data_dir)."""

"""Ready-made jobs taking (spark, data_dir) and returning a DataFrame."""

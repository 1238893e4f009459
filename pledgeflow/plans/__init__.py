"""Jobs and reports over the campaign tables; each takes (spark, data_dir) and returns a DataFrame."""

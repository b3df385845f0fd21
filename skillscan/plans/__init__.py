"""Jobs over a table folder: each takes (spark, tables_dir) and returns a DataFrame."""

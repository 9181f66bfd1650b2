"""Jobs over a folder of loan tables: each takes (spark, tables_dir)."""

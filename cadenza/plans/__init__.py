"""Jobs and reports; each takes (spark, tables, ...)."""

"""Jobs over the input tables, each a function of ``(spark, tables_dir)``."""

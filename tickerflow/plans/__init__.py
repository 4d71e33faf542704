"""Composed jobs. Each public job takes ``(spark, tables_dir)``, reads the landed tables
of that folder and returns the DataFrame it computes (writing first where it is a sink)."""

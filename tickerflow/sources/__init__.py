"""Readers and writers: landed tables, raw pages, JSON documents, Parquet marts, JDBC."""

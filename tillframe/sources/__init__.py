"""Readers and writers: Parquet tables, CSV, JSON, Avro and paged feeds."""

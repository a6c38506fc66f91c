"""Trip-extract ingest and analytics on Spark.

Lists and syncs source files as manifests, turns headed CSV and workbook
extracts into typed, schema-checked Parquet (in batch or as a stream), loads
catalog tables by exact column name while skipping bad files, and answers
profiling, quality and usage questions with DataFrames and Spark SQL.
"""

"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``practice_traces.parquet``, ``recall_predictions.parquet`` and
``lexicon.parquet``, and returns a DataFrame.  Jobs that produce a table
write it under the shared folder (``spark.checkpoint.dir``) and return the
written table.
"""

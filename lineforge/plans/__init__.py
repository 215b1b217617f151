"""Runnable jobs over a landing zone or a documents table.

Every query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the tables as ``<name>.parquet``, and returns a DataFrame. Functions named
``export_*`` run the same work and write text output folders instead.
"""

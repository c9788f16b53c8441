"""Jobs over a folder of tables: each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per table (raw ``invoice_lines``, ``deliveries``
and the five star-schema tables).  Jobs that write take their output folders from the
session's shared ``spark.checkpoint.dir`` and never touch the input folder.
"""

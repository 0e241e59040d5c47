"""Named reports and load jobs; each plan function takes ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write tables
put them under the shared folder named by ``spark.checkpoint.dir``.
"""

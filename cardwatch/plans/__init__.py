"""Jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
table per name (``payments.parquet``, ``cardholders.parquet``, ...).  Jobs
that write files write below a fresh folder under the cluster's checkpoint
root unless a folder is passed in.
"""

"""Jobs and reports. Each report is a pure function of DataFrames; each ``*_job(spark, tables_dir)``
reads the tables it needs from ``tables_dir`` and returns the lazy result."""

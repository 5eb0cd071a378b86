"""Ready-made reports and jobs.

Each public function here takes ``(spark, data_dir)``: a session and a
folder holding the tables as ``<name>.parquet``. It reads what it needs,
applies the operators with the report's standard parameters and returns
the result DataFrame (jobs also write their outputs).
"""

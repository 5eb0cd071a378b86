"""tallyspark: table reconciliation and batch reporting on Apache Spark.

The library compares a source and a target extract of one table and reports
where they agree and differ (by whole row, by column and by control total),
and carries the batch work that surrounds such a comparison: loading files,
databases and catalog tables, cleaning delimited text, joins, set operations,
reshaping, word counts, grouped reports and incremental (streaming) totals.

Every function takes and returns Spark DataFrames (or writes through Spark
writers), so the work is planned by Catalyst and runs on the cluster.

Layout:

* ``functions``  column expressions (parsing, splitting, matching, formatting)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``sources``    readers for files, databases and the catalog
* ``sinks``      writers for CSV, text lines and rewritten tables
* ``plans``      ready-made reports and jobs over a folder of tables
* ``streaming``  incremental versions of the ledger, revenue and word reports
"""

__version__ = "0.1.0"

"""stockflow: spare-parts inventory analytics on Apache Spark.

The package turns the data work of a spare-parts warehouse into Spark
DataFrame jobs:

* ``sources``   - declared schemas, table readers, ingest jobs, sinks, SQL.
* ``functions`` - column expressions (flags, text keys, calendar, money).
* ``operators`` - DataFrame -> DataFrame operators: stock reporting, ledger
  analytics, reports, machines, staff, searches, posting and master data.
* ``plans``     - end-to-end jobs that read a table folder, run operators and
  write their outputs.
* ``streaming`` - Structured Streaming versions of posting and monthly totals.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

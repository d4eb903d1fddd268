"""thermocline: climate-indicator lakehouse jobs on Spark.

Raw landed files (wide yearly emission panels, monthly temperature-anomaly
series), long emission deliveries, disaster records and a station message feed
are parsed, cleaned, deduplicated and converted with DataFrame operators, then
published as bronze, silver and gold Parquet tables and summarised.

Packages:

* ``functions``  column expressions (CSV cells, names, numbers, dates, time).
* ``operators``  generic ``DataFrame -> DataFrame`` building blocks.
* ``sources``    input tables, landed files and the layered table store.
* ``plans``      the jobs, one function per report or table.
* ``streaming``  Structured Streaming versions of the feed and file jobs.
* ``stages``     the bronze -> silver -> gold stages over folders of raw CSV files.
* ``cli``        run any report from the command line.
"""

__version__ = "0.1.0"

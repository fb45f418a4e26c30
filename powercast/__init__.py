"""powercast: power-market analytics and industrial demand forecasting on Spark.

The package rolls large price, load, cross-border flow and macroeconomic tables
up into annual panels, describes them, builds log, growth and structural-break
features, fits chained least-squares models for every series at once with full
inference and residual diagnostics, and projects scenarios into one outlook
table of observed, fitted and forecast values.

Layout:

* ``sources``    declared schemas, table readers, curated loaders and sinks
* ``functions``  column expressions (safe logs, local time, distributions)
* ``operators``  generic DataFrame operators (grouped OLS, describe, growth)
* ``plans``      the domain jobs built from the operators
* ``streaming``  incremental upserts and continuously maintained rollups
* ``jobs``       one ``(spark, tables_dir) -> DataFrame`` function per query
"""

__version__ = "0.1.0"

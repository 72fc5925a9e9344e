"""martlens: marketplace order analytics on Spark.

Raw marketplace exports (orders, items, payments, reviews, buyers, products,
sellers, postcode points, category names) are loaded as Spark tables, joined
and cleaned into an item-level fact table, screened for unusual items with a
quartile fence and an isolation forest, rolled up into monthly revenue series,
backtested against three MLlib regressors and forecast a few months ahead.
Reporting views (KPIs, rankings, chart series) are plain DataFrames.

Sub-packages:

* ``sources``   -- declared raw schemas, table reads and writes, CSV, ingest
* ``functions`` -- column-level helpers (timestamp parsing, money sums, months)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs that read a folder of tables
* ``streaming`` -- Structured Streaming versions of ingest and the fact table
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (the forest grower and scorer) is shipped
# with the task by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

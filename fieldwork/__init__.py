"""fieldwork: Spark-native jobs for five kinds of social-science data work.

Pattern extraction over text columns, reproducible regression reports,
web pages turned into relational rows, text-as-data pipelines and large
randomised experiments. Every job is a DataFrame-to-DataFrame function whose
heavy lifting runs as Spark SQL (joins, aggregations, windows); only p x p
matrix algebra of regression fits happens on the Spark driver.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions handed to Python workers (mapInPandas, applyInPandas) are pickled
# by value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

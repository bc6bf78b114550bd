"""Operators that prepare text corpora for training language models.

They share these conventions:

* Ids are integers, but may be null or duplicated. Null text is treated as empty.
* The output has one row per input row, unless the operator is meant to filter rows.
* Operators read only the input columns they are given, regardless of how other columns are named. When other
  columns are passed through, an output column overwrites an input column of the same name.
* Cross-row operators run their Spark jobs eagerly and stage intermediate tables in
  ``spark.checkpoint.dir``, so losing an executor only requires rerunning its own tasks.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

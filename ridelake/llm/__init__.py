"""Preparing text corpora for language-model training, as Spark jobs.

Functions that run on executors are shipped by value, so worker machines need
NumPy, pandas, PyArrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark.cloudpickle.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

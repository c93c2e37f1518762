"""Operators that prepare text corpora for language-model training.

Every module holds one operator as DataFrame functions with their own
parameters, and one ``(spark, dataset_dir)`` job that runs it over a whole
table. Rules shared by all of them:

* rows without an id stay in the output and take no part in comparisons;
* a null text counts as an empty one;
* repeated rows give repeated output rows, and one id is one document;
* other columns of the input never clash with the operator's own columns.
"""

import sys

from pyspark import cloudpickle

# Executors get these functions by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

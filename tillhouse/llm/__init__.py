"""Operators that prepare text corpora for language-model training.

Documents are rows with an integer `doc_id` and a `text`; null text is treated as empty. Operators select
their input columns by name and isolate intermediate columns, so extra columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

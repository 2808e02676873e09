"""Operators that prepare a text corpus for training language models.

Documents have an integer `doc_id` and a `text` column. Unless documented otherwise, null text is
treated as empty, empty input produces an empty result, and output columns overwrite input columns
of the same name.
"""

from pyspark import cloudpickle

import rowguard

# Pickle task code by value so that executors need its dependencies but not rowguard itself.
cloudpickle.register_pickle_by_value(rowguard)

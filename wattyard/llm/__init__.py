"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Those
named ``with_...`` keep every row and add columns, replacing any existing columns of the same name.
Other columns pass through unchanged. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

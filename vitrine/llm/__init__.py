"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, conversations
or vectors. ``queries`` applies them to the tables of one folder. Nothing
else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Ship these modules' code with the tasks, so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

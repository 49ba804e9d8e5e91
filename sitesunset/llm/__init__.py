"""Operators that prepare a text corpus for training language models.

Each takes `docs`, a DataFrame with an integer `doc_id` column and a string `text` column. Other
columns may have any name: they are passed through or ignored, and never read by accident. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for training language models.

Each module holds one operator on plain DataFrames; ``queries`` applies them to
the text tables of a folder. Functions that run inside tasks are sent with their
code, so executors need the libraries they use but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

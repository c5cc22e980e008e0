"""Operators for preparing text corpora: scoring, filtering, deduplicating, mixing, packing and archiving.

Each module holds one operator that takes a DataFrame and names of its columns;
``queries`` applies them to the tables of a data folder.

Tasks carry the operators' code with them, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

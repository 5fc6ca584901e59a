"""Jobs that turn raw text, pages, messages and vectors into training data.

Every module holds one operator, written over DataFrames with a stated column
contract, and one or two functions of ``(spark, source_dir)`` that run it over
the tables of a folder.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python tasks whole, so the executors
# need the third-party packages but no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

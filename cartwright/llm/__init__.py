"""Operators that turn a raw corpus into training data for language models.

Operators take and return DataFrames; ``queries`` applies them to the tables in a data directory.
Nothing else in the library depends on this package. Unless an operator documents otherwise:

- Documents require the columns ``doc_id`` (an integer) and ``text``. Other columns are ignored,
  regardless of their names.
- Null text is treated as an empty string, and rows with a null id are dropped.
- Texts are never truncated, regardless of length.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

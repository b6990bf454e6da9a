"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators read only their documented columns, so other
columns can have any name. Operators that return the input documents leave them unchanged. Empty input produces an
empty result. Each operator documents how it handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for language-model training.

Documents are rows with a long ``doc_id`` and a string ``text``. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* empty input produces an empty result with the usual output schema;
* extra input columns may have any name. If passed through, they are replaced by output columns of the same name.

Operators that take a ``Scratch`` store their result's backing files there, so it must outlive the result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

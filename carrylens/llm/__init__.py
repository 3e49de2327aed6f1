"""Operators that turn a raw text corpus into training data.

A *document* is a row with an integer ``doc_id`` and a ``text``; some operators also read ``lang``
and ``source``. Unless documented otherwise, a *word* is a token delimited by ASCII whitespace,
null text is treated as empty, and texts are processed in full, without truncation.

Operators that *report* return their own columns and ignore any extra input columns.
Operators that *filter* or *rewrite* preserve the input columns, regardless of their names.
Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw documents and web pages into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns; pages have ``url`` and ``html``. Null
text is treated as empty. Operators that evaluate each row return their input with columns added,
replacing any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

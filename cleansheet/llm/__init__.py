"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with a bigint ``doc_id`` and a string ``text``. All handle edge cases the same way:

* Null text is treated as an empty string, and long texts are never truncated.
* IDs are only passed through, so they may be null or duplicated.
* Other columns are never read, regardless of their names. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a text corpus into training data for language models.

Spark handles partitioning, shuffles and joins; within a task, NumPy processes a few megabytes of
text at a time. Nothing else in the library depends on this subpackage. The ``README.md`` in this
directory describes the operators, and ``queries`` applies each of them to a directory of tables.
"""

from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

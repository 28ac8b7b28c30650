"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies
them to the tables of a folder.  The functions that run inside Python workers
are sent by value, so executors need only PySpark and the scientific stack.
"""

import sys

from loopstock.session import ship_to_executors

ship_to_executors(sys.modules[__name__])

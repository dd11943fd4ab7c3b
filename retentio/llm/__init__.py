"""Operators for preparing language-model training data from documents and web pages.

Functions of this package run inside executor tasks. They are shipped with
the tasks, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

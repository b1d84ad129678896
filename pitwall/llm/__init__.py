"""Operators for building language-model training corpora from documents, pages, vectors and chats.

Each module holds one operator with its general interface and a job function
``(spark, data_dir)`` that applies it to a whole stored table.  Nothing outside
this subpackage imports it.

The Python functions of this subpackage travel to the executors by value, so a
cluster needs the third-party libraries there but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

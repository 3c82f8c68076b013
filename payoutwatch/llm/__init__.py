"""Jobs that prepare text, page and embedding tables for training language models.

Each module holds one operator with its own general interface; ``queries`` applies the
operators to whole tables.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Ship the task code of these modules by value, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

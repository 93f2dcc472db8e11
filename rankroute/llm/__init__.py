"""Training text preparation: archives, cleaning, deduplication, tokenization, packing, sharding.

Operators read ``doc_id`` (an integer) and ``text``. Other columns may have any name: they are
either ignored or passed through, and only an operator's documented output columns overwrite them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

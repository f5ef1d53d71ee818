"""Prepare text corpora for language model training, from filtering to writing token files.

See ``README.md`` in this folder for the operators. The rest of the library does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

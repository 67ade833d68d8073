"""Operators that turn raw documents into training data for language models.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Training data preparation for language models: filtering, deduplication, mixing and formatting.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed. Any module it references
# is pickled in full, so import individual names from modules that use the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

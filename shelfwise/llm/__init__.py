"""Text corpus preprocessing for language model training. Not used by the rest of the library.

Unless documented otherwise, an operator returns every input row, including duplicates, with its
output columns added. An output column replaces an input column of the same name; no other name
collisions are possible. Null text is treated as empty, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

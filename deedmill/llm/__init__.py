"""Text corpus preparation for language model training: extract, filter, deduplicate, mix, pack.

Each module implements one DataFrame operator; ``jobs`` applies them to the tables in a data
directory. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

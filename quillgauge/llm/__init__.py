"""Text corpus preparation for language model training. See README.md in this package for usage."""

from pyspark import cloudpickle

import quillgauge

# Serialize the NumPy kernels with their tasks, so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(quillgauge)

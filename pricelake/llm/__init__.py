"""Operators that turn a raw text corpus into training data for language models.

Spark handles reads, shuffles and joins; each task processes text as flat NumPy and Arrow arrays in
batches of a few megabytes. Operators select only the columns they need, so extra input columns
never collide with internal ones. Intermediate tables are written to `spark.checkpoint.dir`.
"""

import sys

from pricelake.session import ship_module_to_executors

ship_module_to_executors(sys.modules[__name__])

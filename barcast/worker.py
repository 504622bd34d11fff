"""Process-wide Python worker tuning, called by task functions on startup."""

import gc
from functools import cache
from importlib import import_module

import numpy as np


@cache
def tune_worker() -> None:
    """Reduce GC and allocation overhead, which is significant in short tasks. Runs once per worker."""
    # Spark runs garbage collection after every task. Freezing the loaded libraries keeps the
    # collector from traversing all their objects each time.
    import_module("pandas")
    gc.freeze()
    # glibc returns freed memory to the OS until freeing a larger block raises its threshold. Free
    # one now so the neural network avoids page faults from reallocating its buffers every batch.
    np.empty(30 << 20, np.uint8)

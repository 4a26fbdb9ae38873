"""Text corpus preparation for language-model training: scoring, deduplication, scanning, mixing and tokenisation.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, every operator

- processes texts of any length without truncation, and treats null text as empty;
- decodes invalid UTF-8 bytes as the replacement character, but passes the original rows through unchanged;
- returns one row per input row, even with null ids or duplicate rows, and no rows for an empty corpus;
- ignores other columns. If it passes them through, its output columns overwrite any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

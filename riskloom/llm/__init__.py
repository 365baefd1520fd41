"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Unless documented
otherwise:

- null text is treated as an empty string, and text is processed in full regardless of length;
- every input row produces its own result, including duplicates and rows with a null ``doc_id``;
- other columns are ignored regardless of name, or passed through unchanged by functions that
  return documents;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language-model training: score, deduplicate, mix and tokenize.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Each input row produces one output row, so duplicate rows produce identical results.
- Null text is treated as an empty string, and long text is never truncated.
- Where order matters, rows are ordered by ``doc_id`` ascending, nulls last.
- Other columns pass through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the same output schema.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training.

The operators take and return DataFrames, and follow these conventions:

- A document is a row with `doc_id` and `text`. Other columns pass through unchanged, unless an
  output column with the same name overwrites them.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- When documents are compared, they are ordered by `doc_id`, nulls last. Rows with the same id and
  text are treated as one document and get the same result. Different texts with the same id are
  separate documents, ordered by a hash of the text.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

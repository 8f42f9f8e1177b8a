"""Text preprocessing for language-model training: cleaning, deduplication, labelling and packing.

The operators take DataFrames of documents (`doc_id`, `text`) or pages (`page_id`, `url`, `html`).
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Each row is treated as a separate record, even if its id is null or duplicated.
- Extra columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

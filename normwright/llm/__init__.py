"""Text corpus preparation for language-model training: archiving, extraction, filtering, deduplication, tokenization.

Operators take DataFrames of documents (`doc_id`, `text`) or pages (`page_id`, `url`, `html`). All of them treat null
text as empty, treat invalid UTF-8 bytes as U+FFFD, and process texts of any length without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

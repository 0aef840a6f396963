"""Prepare a text corpus for training a language model: filter, deduplicate and mix it.

Documents are rows with an integer ``doc_id`` and a ``text``. "Earlier" means a smaller
``doc_id``. Words are delimited by ASCII whitespace. Unless an operator documents otherwise,
edge cases are handled as follows:

* Null text is treated as empty, and text is never truncated. Task memory is proportional to the
  longest text.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored, regardless of their names. An operator that adds columns to its input
  overwrites existing columns with the same names.
* Row-level operators (quality rules and classifier, URL filter, secret scan) ignore IDs, so null
  IDs, duplicate IDs and duplicate rows get no special handling.
* Cross-document operators (deduplication, decontamination, mixing) drop rows with a null
  ``doc_id``, since results could not reference them. Rows that share a ``doc_id`` are one
  document: they are not duplicates of each other, and a decision on one applies to all. For such
  rows, substring and suffix-array deduplication remove from each text only the duplicate spans
  found in that text.

Conversation repair and chat formatting take conversation turns and document their own edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors only need numpy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preparation for language-model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``, or of web pages with
``page_id``, ``url`` and ``html``. Other columns may have any name. ``queries`` runs each operator on a
data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

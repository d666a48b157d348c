"""Operators that turn raw pages and documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and ``html``. Other
columns are ignored or passed through, regardless of their names. See README.md in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; web pages have ``page_id``, ``url``
and ``html``. All of these are nullable, ids need not be unique, and extra columns may have any
name. Every operator processes texts without truncation and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

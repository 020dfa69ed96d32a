"""Operators that prepare a text corpus for training language models.

=================== ==========================================================================
``language_id``     identify each document's language with a string kernel
``bpe``             encode and decode text with a tokenization automaton
``decontamination`` find benchmark passages using a positional inverted index
``neighbours``      search embeddings for approximate nearest neighbours
``chat``            render conversations and their loss masks from a template
``repeats``         find and remove long repeated byte strings with suffix arrays
``warc``            resolve a crawl's not-modified revisit records to their payloads
``sharding``        partition a corpus into shards of equal byte size and similar metadata
``simhash``         cluster near-duplicate documents
``secret_scan``     find and redact credentials
=================== ==========================================================================

``queries`` applies them to a folder of corpus tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

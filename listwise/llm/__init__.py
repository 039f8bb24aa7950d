"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and beside it
the query that applies the operator to the ``documents`` or ``embeddings``
table of a data folder.
"""

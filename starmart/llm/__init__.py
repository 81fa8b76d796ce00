"""Operators that prepare text for training language models.

The rest of the library does not use this package. Each module holds one
operator over a table of documents (or embeddings); ``queries`` applies them
to whole tables.
"""

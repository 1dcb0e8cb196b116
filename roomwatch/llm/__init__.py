"""Training-data operators for text corpora, web pages and embeddings.

Each module holds one operator with a general interface and the named job that
applies it to a folder of tables.  Nothing else in the library imports this
subpackage.
"""

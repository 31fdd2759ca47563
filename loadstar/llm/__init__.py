"""Operators that prepare text corpora for language-model training.

Every operator takes a table of documents (``doc_id``, ``text`` and any other
columns) and returns a DataFrame; each module also holds the job that applies
its operator to the ``documents`` table of a data folder.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator over a documents table (``doc_id``, ``text``, ``source`` and any
further columns); ``queries`` applies them to the tables of a folder. A word is a run of
characters other than space and the ASCII controls 9 to 13, in every operator.
"""

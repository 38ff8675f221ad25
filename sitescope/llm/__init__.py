"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text``, ...);
``queries`` applies them to a whole folder of tables.
"""

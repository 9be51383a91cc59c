"""Preparation of text corpora for language-model training.

Every operator takes the corpus as a DataFrame with ``doc_id`` and ``text``
(other columns are ignored unless its docstring says otherwise) and returns a
table keyed by ``doc_id``. Each module ends with the job that applies its
operator to a folder of Parquet tables.
"""

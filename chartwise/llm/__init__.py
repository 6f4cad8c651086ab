"""Preparing text for language-model training: filters, duplicates, tokens and shards.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``
column (null text counts as empty) and works on whole texts. Executors import
this package, so install it there or ship it with ``--py-files``.
"""

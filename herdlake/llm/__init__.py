"""Prepare a text corpus for language-model training: filter, deduplicate, tokenise and pack.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, rows with a null id are dropped, other columns
are ignored regardless of name, and empty input produces an empty result. Each text is processed
whole, so task memory grows with the longest document.
"""

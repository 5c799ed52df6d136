"""Preparation of text corpora for language-model training, as Spark jobs over documents.

Every operator takes a DataFrame with the columns ``doc_id`` (integer) and ``text`` and
ignores columns it does not name. ``encore.llm.queries`` applies each one to a folder of
tables.
"""

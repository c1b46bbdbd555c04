"""Operators that prepare text corpora for language-model training, at any corpus size.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (or the columns its docstring
names), reads only those columns, and returns a table of its own columns, so extra columns and
their names never matter. :mod:`tallyspark.llm.queries` applies each to a folder of tables.
"""

"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Columns added by an operator
replace input columns of the same name (case-insensitive). Other input columns are passed through
or ignored, regardless of their names. ``queries`` applies each operator to a directory of tables.
"""

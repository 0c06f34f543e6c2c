"""Preparation of text corpora for language-model training.

Operators take a DataFrame of documents and return a DataFrame; ``jobs`` holds
the ready-made jobs of ``(spark, tables_dir)`` that apply them to the
``documents`` table. A null text counts as empty everywhere. Operators read
only the columns they are told about, so further columns may have any name.

Some operators run Python code inside tasks. It travels with them; the
libraries that it imports must be installed on the executors.
"""

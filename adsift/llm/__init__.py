"""Preparing text for language-model training: cleaning, deduplication, filtering and encoding.

Each module holds one operator.  Operators take a DataFrame and name its id and text
columns by parameter; they read no other column, so extra columns never clash with theirs.
Null texts count as empty unless a module says otherwise.  The ``*_job`` functions apply an
operator to a stored table, with ``(spark, tables_dir)`` as arguments.
"""

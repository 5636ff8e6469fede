"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with their documented input columns, usually ``doc_id`` and ``text``. Those that
add columns preserve all rows and other columns, and overwrite any existing column with the same name.
"""

"""Building blocks for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` has
the named jobs over a folder of tables.
"""

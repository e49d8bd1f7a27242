"""Text corpus preprocessing for language-model training.

A documents table has an integer `doc_id` column and a `text` column. Unless an operator states otherwise, null text is
treated as empty, invalid UTF-8 as U+FFFD, and other columns are ignored and do not collide with output columns.
Nothing else in the library depends on this package.
"""

"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with the columns `doc_id` (an integer) and `text`,
and ignores any columns it does not use, regardless of their names. Nothing else in the library
depends on this package.
"""

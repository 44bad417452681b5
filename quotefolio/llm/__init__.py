"""Text corpus preprocessing for language-model training.

The operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``.
Nothing else in the library depends on this package.
"""

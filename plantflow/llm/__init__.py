"""Operators that prepare a text corpus for training language models.

Operators read the `doc_id`, `text` and `source` columns of a document table unless their
docstrings say otherwise. Added columns replace existing columns of the same name, and all other
columns are preserved. Every operator accepts empty input and returns an empty result for it.
The rest of the library does not depend on this package.
"""

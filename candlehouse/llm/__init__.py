"""Operators that turn raw documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""

from candlehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

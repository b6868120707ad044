"""Prepare LLM training data from web pages, documents and chats.

A documents table has a bigint ``doc_id`` and a string ``text``. Operators read only their
documented columns, so extra columns can have any name. Null text is treated as an empty string.
"""

from bomcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

"""Operators that prepare a text corpus for training a language model.

Documents have ``doc_id`` and ``text`` columns; embeddings have ``vec_id`` and ``embedding``. Nothing
else in the library depends on this package.
"""

from touchline.session import register_pickle_by_value

register_pickle_by_value(__name__)

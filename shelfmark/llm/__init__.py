"""Operators that prepare a text corpus for training language models.

Document operators read the ``doc_id`` (integer) and ``text`` columns, plus ``lang`` or ``source``
where documented. Other columns never affect processing, regardless of their names. Nothing else in
the library depends on this subpackage.
"""

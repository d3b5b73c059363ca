"""Type checks for the library's exceptions inside tasks."""

from __future__ import annotations


def is_instance_by_name(error: BaseException, error_type: type) -> bool:
    """Like ``isinstance``, but compare classes by module and name.

    Tasks use pickled copies of the library's classes, while a user's model may import the installed ones.
    """
    return any(
        (cls.__module__, cls.__name__) == (error_type.__module__, error_type.__name__)
        for cls in type(error).__mro__
    )

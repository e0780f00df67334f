"""Fault injection for simulating a crash partway through a job."""

import contextlib
from collections.abc import Iterator
from unittest import mock

import pytest


@contextlib.contextmanager
def stopped_at(owner: object, name: str, after_it_ran: bool = False) -> Iterator[None]:
    """Patch ``owner.name`` to raise an error and assert that the block fails with it."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after_it_ran:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield

"""Fault injection for simulating a job failure at a chosen point."""

from contextlib import contextmanager
from itertools import count

import pytest


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_at(owner, name: str, call: int = 1):
    """Patch ``name`` on ``owner`` to raise from the ``call``-th call on; expect the block to fail."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= call:
            raise Stopped(f"Stopped at {name}")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped at"
    ):
        patch.setattr(owner, name, inject_failure)
        yield

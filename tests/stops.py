"""Fault injection helpers for crashing a job mid-run."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(BaseException):
    """Simulated process termination. Bypasses any cleanup in ``except Exception`` handlers."""


@contextmanager
def stopped_at(owner: object, function: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``function`` on ``owner`` to crash after ``after_calls`` calls, and assert that the block crashes."""
    original = getattr(owner, function)
    call_counter = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, function, call_or_crash)
        yield

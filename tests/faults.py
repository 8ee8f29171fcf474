"""Helpers for recording method calls and injecting faults that simulate a node failure."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at(
    owner: type,
    method: str,
    when: Callable[..., bool] = lambda *args: True,
    afterwards: bool = False,
):
    """Patch a method so that calls matching ``when`` raise :class:`SimulatedCrash`, running it first if ``afterwards``."""
    original = getattr(owner, method)

    def inject_fault(*args):
        if not when(*args):
            return original(*args)
        if afterwards:
            original(*args)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_fault)
        yield


@contextmanager
def calls_of(owner: type, method: str):
    """Spy on a method, yielding a list that records the arguments of each call."""
    calls = []
    with stop_at(owner, method, lambda *args: calls.append(args)):
        yield calls

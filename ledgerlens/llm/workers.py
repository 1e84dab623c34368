"""What a Python worker keeps from one batch of rows to the next."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark import Broadcast

T = TypeVar("T")
_kept: list[Any] = []


def keep(build: Callable[..., T], shared: Broadcast) -> T:
    """``build(shared.value)``, made once and kept until the worker needs another such object.

    Spark hands the workers of one job on to the next, so each keeps a single large object, not one for every job.
    """
    value = shared.value
    if not (_kept and _kept[0] is build and _kept[1] is value):
        _kept.clear()
        _kept.extend([build, value, build(value)])
    return _kept[2]

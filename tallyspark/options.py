"""Options of a comparison."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class CompareOptions:
    """How two versions of a dataset are paired and compared.

    * ``scale`` / ``tolerance``: doubles are rounded half-even to ``scale``
      decimals and differ when more than ``tolerance`` apart.
    * ``null_token``: a null string cell matches the text ``NULL`` in any case.
    * ``hot_key_rows``: a key with more rows than this (both sides together)
      is numbered by a range-partitioned sort instead of a window on the key,
      so one hot key never lands in a single task.
    * ``max_broadcast_keys``: the largest hot-key list that is broadcast;
      beyond it the hot-key lookups shuffle instead.
    """

    scale: int = 2
    tolerance: Decimal = Decimal("0.01")
    null_token: bool = True
    hot_key_rows: int = 1_000_000
    max_broadcast_keys: int = 200_000

    def with_(self, **changes) -> "CompareOptions":
        return replace(self, **changes)


DEFAULT_OPTIONS = CompareOptions()

"""A dictionary that computes missing values and forgets those not used lately."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """Holds at most twice `size` values: when full, it keeps the last generation and starts a new one."""

    def __init__(self, compute: Callable, size: int = 250_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

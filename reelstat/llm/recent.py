"""Bounded memory of results that a Python worker needs again and again."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable


class Recent(dict):
    """``self[key]`` is ``make(key)``, remembered for keys used lately.

    At most twice ``limit`` entries are held: when the newer ones reach the
    limit they become the older ones, and older ones move up when used.
    """

    def __init__(self, make: Callable[[Hashable], object], limit: int = 600_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key: Hashable) -> object:
        value = self.older.get(key)
        return self.add(key, self.make(key) if value is None else value)

    def add(self, key: Hashable, value: object) -> object:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def unknown(self, keys: Iterable[Hashable]) -> list[Hashable]:
        """The keys that would have to be made."""
        return [key for key in keys if key not in self and key not in self.older]

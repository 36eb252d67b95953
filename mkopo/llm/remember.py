"""A bounded memory for the tokens of words, looked up at the speed of a dict."""

from __future__ import annotations

from collections.abc import Callable


class UnevenSpaces(ValueError):
    """A text whose words cannot be encoded one by one, because their spaces may share tokens."""


class Remember(dict):
    """Computes missing values; keeps the first ``most`` of them, which hold the frequent keys.

    Keys of more than ``longest`` characters are computed each time, so that the
    memory is bounded in bytes as well.
    """

    def __init__(self, compute: Callable, most: int, longest: int | None = None):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.most and (self.longest is None or len(key) <= self.longest):
            self[key] = value
        return value

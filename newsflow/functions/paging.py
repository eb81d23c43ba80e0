"""Feed paging parameters as the feed endpoint reads them.

``limit`` and ``page`` arrive as raw query-string values or not at all. A value
counts only if it is a base-10 integer with an optional sign and nothing else
that fits in 64 bits; anything else falls back to the default. ``limit``
defaults to 10, a value of 0 or less becomes 10 and one above 50 becomes 50.
``page`` defaults to 1 and a value of 0 or less becomes 1; it has no cap.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Past leading zeros, a 64-bit integer has at most 19 digits.
_INTEGER = re.compile(r"([+-]?)0*([0-9]{1,19})")
INT64_MIN, INT64_MAX = -(1 << 63), (1 << 63) - 1

DEFAULT_LIMIT, MAX_LIMIT, DEFAULT_PAGE = 10, 50, 1


def parse_int(raw: str | None, default: int) -> int:
    found = _INTEGER.fullmatch(raw or "")
    if not found:
        return default
    value = int(found[1] + found[2])
    return value if INT64_MIN <= value <= INT64_MAX else default


@dataclass(frozen=True)
class Page:
    limit: int
    page: int

    @property
    def first(self) -> int:
        """1-based position of the first row on the page."""
        return (self.page - 1) * self.limit + 1

    @property
    def last(self) -> int:
        """1-based position of the last row on the page."""
        return self.page * self.limit


def page_params(limit: str | None = None, page: str | None = None) -> Page:
    lim = parse_int(limit, DEFAULT_LIMIT)
    if lim <= 0:
        lim = DEFAULT_LIMIT
    lim = min(lim, MAX_LIMIT)
    pg = parse_int(page, DEFAULT_PAGE)
    if pg <= 0:
        pg = DEFAULT_PAGE
    return Page(lim, pg)

"""Small warehouses built by tests."""

from __future__ import annotations

import datetime as dt


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)

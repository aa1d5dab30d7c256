"""Helpers of the warehouse tests: times from text, rows in a fixed order, physical plans."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime


def ts(text: str | None):
    """A naive timestamp from ``YYYY-MM-DD[ HH:MM:SS]`` text."""
    if text is None:
        return None
    return datetime.fromisoformat(text)


def rows_of(df, order=None):
    """The rows of ``df`` as tuples, sorted by ``order`` (default: all columns)."""
    data = [tuple(r) for r in df.collect()]
    key = order or (lambda t: tuple((x is None, x if x is not None else 0) for x in t))
    return sorted(data, key=key)


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()

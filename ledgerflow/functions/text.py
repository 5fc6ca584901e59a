"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of attempt-text lines and header parts:
# space, tab, carriage return, line feed.
_EDGE_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def strip_ws(col: Column) -> Column:
    """Remove spaces, tabs, CR and LF at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")

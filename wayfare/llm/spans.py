"""The columns in which jobs report spans found in a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spans_text(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(spans: str | Column) -> Column:
    """SHA-256 of ``spans_text``."""
    return F.sha2(spans_text(spans), 256)


def count_kind(spans: str, kind: str) -> Column:
    """How many spans are of the given kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

"""Text forms of the spans that the scans find."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spans_text(spans: Column, kinds: list[str] | None = None) -> Column:
    """`kind:start:end` of each span in order, comma-joined; only the given kinds when named."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

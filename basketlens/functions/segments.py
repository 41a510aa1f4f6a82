"""RFM score code and the named segments it maps to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names by recency score (rows, 1 to 5) and frequency score (columns, 1 to 5).
# The names are output values and keep their spellings.
SEGMENT_GRID = (
    ("hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"),
    ("hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"),
    ("about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"),
    ("promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"),
    ("new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"),
)


def rfm_score_code(recency_score: Column, frequency_score: Column) -> Column:
    """Recency digit followed by frequency digit, e.g. ``"42"``."""
    return F.concat(recency_score.cast("string"), frequency_score.cast("string"))


def segment_of(recency_score: Column, frequency_score: Column) -> Column:
    """Segment name of a pair of scores from 1 to 5."""
    names = F.array(*[F.lit(name) for row in SEGMENT_GRID for name in row])
    return F.get(names, ((recency_score - 1) * 5 + frequency_score - 1).cast("int"))


def value_tier(bin_number: Column) -> Column:
    """Quartile bin 1..4 to the tier letters D, C, B, A (A is the highest)."""
    return F.element_at(F.array(*[F.lit(x) for x in ("D", "C", "B", "A")]), bin_number)

"""Length-dependent fuzzy string equality.

Two strings are fuzzy-equal when their unit-cost Levenshtein distance (in code
points) is within a limit set by the longer string: 0 for 0-1 characters, 1 for
2-8 and 2 for 9 or more.  The relation is not transitive, so it is only ever used
as a join condition, never as a grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edit limit by length of the longer string: (min length, limit), checked longest first.
EDIT_LIMITS = ((9, 2), (2, 1), (0, 0))
MAX_EDITS = 2


def edit_limit(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    expr = None
    for min_len, limit in EDIT_LIMITS:
        expr = (F.when(longest >= min_len, F.lit(limit)) if expr is None
                else expr.when(longest >= min_len, F.lit(limit)))
    return expr.otherwise(F.lit(0))


def bounded_distance(a: Column, b: Column) -> Column:
    """Levenshtein distance, or -1 when it exceeds the largest limit."""
    return F.levenshtein(a, b, MAX_EDITS)


def fuzzy_equal(a: Column, b: Column) -> Column:
    """Cheap length gate first, then the bounded edit distance within the limit."""
    d = bounded_distance(a, b)
    return (F.abs(F.length(a) - F.length(b)) <= MAX_EDITS) & (d >= 0) & (d <= edit_limit(a, b))

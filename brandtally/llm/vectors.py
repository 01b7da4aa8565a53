"""Validation checks for embedding vector columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < math.inf), lit(False))

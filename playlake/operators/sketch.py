"""Mergeable distinct-count sketches (HyperLogLog, Apache DataSketches format)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the register count. 2^14 registers give about 0.8% standard error, so a
# 5% error bound sits beyond six standard errors; small sets stay exact.
DEFAULT_LG_K = 14


def distinct_sketch(c: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: sketch of the distinct non-NULL values of ``c``."""
    return F.hll_sketch_agg(c, lg_k)


def merge_sketches(c: Column | str) -> Column:
    """Aggregate: union of sketches; sketches of any precision may be merged."""
    return F.hll_union_agg(c, True)


def sketch_estimate(c: Column | str) -> Column:
    """Distinct-count estimate of a sketch, as a long."""
    return F.hll_sketch_estimate(c).cast("bigint")

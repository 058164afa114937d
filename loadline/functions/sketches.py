"""Mergeable HyperLogLog sketches for approximate distinct counts (about 0.8% standard error)."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

from loadline.functions.basics import ColumnOrName

_LOG_REGISTERS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    return hll_sketch_agg(value, _LOG_REGISTERS)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the distinct count independently of input order.

    An unmerged sketch's estimate depends on insertion order, so the sketch is first merged with
    itself.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))

"""Report labels and metric-list naming."""

from pyspark.sql import Column, functions as F

from loadlens.config import LABEL_PREFIX
from loadlens.functions.text import basename, strip_prefix


def column_label(agg: Column, metric: Column, prefix: str = LABEL_PREFIX) -> Column:
    """``<agg>_<metric>`` with one leading ``prefix`` removed from the metric."""
    return F.concat(agg, F.lit("_"), strip_prefix(metric, prefix))


def agg_from_file(list_file: Column) -> Column:
    """Aggregate named by a metric list: its file name up to the first '_'."""
    return F.substring_index(basename(list_file), "_", 1)

"""Row-wise sums and averages over report columns.

A transformation set is an ordered list of steps. A report row is a map from column name to value, and
the steps are folded over it one after the other. However long a chain of steps is, the plan stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

STEPS = "array<struct<step:int,file_name:string,op:string,output_column:string,inputs:array<string>>>"


def row_sum(cells: Column) -> Column:
    """Sum of the non-NULL values of an array; 0.0 when all are NULL."""
    return F.aggregate(cells, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def row_avg(cells: Column) -> Column:
    """Mean of the non-NULL values of an array; NULL when all are NULL."""
    present = F.size(F.filter(cells, lambda x: x.isNotNull()))
    return F.when(present > 0, row_sum(cells) / present)


def step_sets(transforms: DataFrame) -> DataFrame:
    """Each transformation folder with its steps in order."""
    step = F.struct("step", "file_name", "op", "output_column", "inputs")
    return transforms.groupBy("transform_dir").agg(F.array_sort(F.collect_list(step)).cast(STEPS).alias("steps"))


def absent(inputs: Column, names: Column) -> Column:
    """The inputs that are not among ``names``, each once, in their order."""
    return F.filter(F.array_distinct(inputs), lambda c: ~F.array_contains(names, c))


def apply_steps(values: Column, steps: Column) -> Column:
    """The map ``values`` after all steps: made columns added, columns read by an applied step dropped.

    A step that names an absent column is passed over. A sum takes NULL as 0; a mean ignores it.
    """
    state = "struct<values:map<string,double>,read:array<string>>"

    def step(seen: Column, s: Column) -> Column:
        cells = F.transform(s["inputs"], lambda c: seen["values"][c])
        made = F.when(s["op"] == "sum", row_sum(cells)).otherwise(row_avg(cells))
        others = F.map_filter(seen["values"], lambda c, _: c != s["output_column"])
        after = F.struct(F.map_concat(others, F.create_map(s["output_column"], made)).alias("values"),
                         F.concat(seen["read"], s["inputs"]).alias("read"))
        missing = F.size(absent(s["inputs"], F.map_keys(seen["values"]))) > 0
        return F.when(missing, seen).otherwise(after.cast(state))

    start = F.struct(values.alias("values"), F.array().cast("array<string>").alias("read")).cast(state)
    return F.aggregate(steps, start, step, lambda seen: F.map_filter(seen["values"], lambda c, _: ~F.array_contains(seen["read"], c)))


def passed_over(columns: Column, steps: Column) -> Column:
    """Steps that lack a column, with the ``missing`` names, when a report offers ``columns``."""
    skipped = "array<struct<file_name:string,step:int,output_column:string,missing:array<string>>>"
    state = f"struct<names:array<string>,skipped:{skipped}>"

    def step(seen: Column, s: Column) -> Column:
        missing = absent(s["inputs"], seen["names"])
        row = F.struct(s["file_name"], s["step"], s["output_column"], missing.alias("missing"))
        made = F.struct(F.concat(seen["names"], F.array(s["output_column"])), seen["skipped"]).cast(state)
        return F.when(F.size(missing) == 0, made).otherwise(F.struct(seen["names"], F.concat(seen["skipped"], F.array(row))).cast(state))

    return F.aggregate(steps, F.struct(columns, F.array().cast(skipped)).cast(state), step, lambda seen: seen["skipped"])


def derive(reports: DataFrame, keys: list[str], transforms: DataFrame) -> DataFrame:
    """Each transformation set applied to its own copy of a report in long form (``keys``, label, value).

    Returns transform_dir, ``keys``, column and value, a row per remaining column, NULL values included.
    """
    cells = F.map_from_entries(F.collect_list(F.struct("label", F.col("value").cast("double"))))
    rows = reports.groupBy(*keys).agg(cells.alias("_values")).crossJoin(step_sets(transforms))
    return rows.select("transform_dir", *keys, F.explode(apply_steps(F.col("_values"), F.col("steps"))).alias("column", "value"))

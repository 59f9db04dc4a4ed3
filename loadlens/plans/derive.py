"""Derived reports: transformation sets applied to the wide host report or to
the merged parameter-sweep table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.operators.derive import derive, passed_over, step_sets
from loadlens.operators.dims import reliable_checkpoint
from loadlens.plans.discovery import discover_in
from loadlens.plans.inputs import TARGET_KEY, WINDOW_KEY, Inputs
from loadlens.plans.report import LEAD, REPORT_FILE, host_report_of, label_order
from loadlens.plans.runs import compare_runs_of, label_repeats_of, run_inputs, run_reports_of, run_tags_of, with_tag_columns
from loadlens.sources.control import load_transforms
from loadlens.sources.publish import output_folder, publish_file
from loadlens.sources.tables import read_table


def remaining_columns(labels: list[str], steps: list) -> list[str]:
    """Report columns after all steps: kept ones in their order, then made ones in the order of the steps."""
    order, read = list(labels), set()
    for step in steps:
        if all(c in order for c in step.inputs):
            order += [step.output_column] if step.output_column not in order else []
            read.update(step.inputs)
    return [c for c in order if c not in read]


def write_derived_csvs(derived: DataFrame, reports: DataFrame, keys: list[str], lead: dict[str, str], labels: list[str],
                       transforms: DataFrame, report_path: str) -> None:
    """Write each set's derived report beside the report, as ``<report>-<set>.csv``, rows in the report's order.

    Sets are written one by one, since each has its own columns.
    """
    names = reports.select(*keys, *lead).distinct()
    for r in step_sets(transforms).collect():
        columns = remaining_columns(labels, r.steps)
        own = derived.where(F.col("transform_dir") == r.transform_dir).groupBy(*keys).pivot("column", columns).agg(F.first("value"))
        path = f"{report_path.removesuffix('.csv')}-{r.transform_dir.strip('/').replace('/', '_')}.csv"
        publish_file(own.join(names, keys), path, keys, lead | {c: c for c in columns})


def derive_report(spark: SparkSession, base: str) -> DataFrame:
    """Transformation sets of ``base`` applied to its host report, also written beside REPORT_FILE."""
    inputs = Inputs.load(spark, base)
    resolved = discover_in(inputs)
    reports = reliable_checkpoint(host_report_of(inputs, resolved))
    transforms, keys = load_transforms(read_table(spark, base, "transform_lines")), TARGET_KEY + WINDOW_KEY
    derived = reliable_checkpoint(derive(reports, keys, transforms))
    write_derived_csvs(derived, reports, keys, LEAD, label_order(resolved), transforms, f"{output_folder(spark, base)}/{REPORT_FILE}")
    return derived


def derive_runs(spark: SparkSession, base: str) -> DataFrame:
    """Transformation sets of ``base`` applied to the merged parameter-sweep table, also written beside runs-merge.csv."""
    inputs, runs, resolved = run_inputs(spark, base)
    tags = run_tags_of(label_repeats_of(read_table(spark, base, "workload_runs")))
    merged = reliable_checkpoint(compare_runs_of(run_reports_of(inputs, runs, resolved), tags))
    transforms, keys = load_transforms(read_table(spark, base, "transform_lines")), ["run_id"] + TARGET_KEY
    derived = reliable_checkpoint(derive(merged, keys, transforms))
    tagged, tag_names = with_tag_columns(merged)
    write_derived_csvs(derived, tagged, keys, tag_names | LEAD, label_order(resolved), transforms, f"{output_folder(spark, base)}/runs-merge.csv")
    return derived


def derive_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Steps of ``base`` that its reports have no columns for, with the missing names."""
    # The names of columns depend on what reports at the end of the points, so no other points are read.
    resolved = discover_in(Inputs.load(spark, base))
    offered = resolved.agg(F.collect_set("label").alias("labels"))
    sets = step_sets(load_transforms(read_table(spark, base, "transform_lines"))).crossJoin(offered)
    return sets.select("transform_dir", F.explode(passed_over(F.col("labels"), F.col("steps"))).alias("s")).select("transform_dir", "s.*")

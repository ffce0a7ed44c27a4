"""Exact running totals and row numbers within groups of any size.

A standard window sorts an entire group in one task. These operators first range-partition the table
into roughly equal partitions, so a large group spans many of them. Running totals are computed
within each partition and then offset by the totals of the preceding partitions. Only one summary
row per group and partition is shuffled to compute the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.execution import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total `<name>_so_far` and group total `<name>_total` per value column.

    `group_cols` must be non-null, and `order_cols` must uniquely identify each row within a group.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned.groupBy(*group_cols, "slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = partition_totals.select(
        *group_cols,
        "slice",
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    ).fillna(0, [f"{name}_so_far" for name in value_cols])

    partition_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, [*group_cols, "slice"])
        .withColumns(running_totals)
        .drop("slice")
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group. Has the same preconditions as `with_running_totals`."""
    numbered = with_running_totals(
        df.withColumn("one", F.lit(1)), group_cols, order_cols, ["one"]
    )
    return numbered.withColumnRenamed("one_so_far", output_col).drop("one", "one_total")

"""Per-class Mann-Whitney U tests for any number of classes, with exact p-values for small classes.

Rows are counted per class and distinct value, and the counts are range-partitioned into evenly sized blocks. Each block
reduces its part of a class to a few partial sums, so even a skewed class with a third of the rows is ranked by many
tasks. The p-values are also computed on the executors, from one row per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, number, number_sql, require_columns
from tablewright.functions.predicates import all_not_missing
from tablewright.functions.rank_sum_tails import rank_sum_p_values
from tablewright.operators.classes import any_class_names
from tablewright.operators.reshape import COLUMN_INDEX, VALUE, column_name_from_index

# A test is exact if the smaller group has at most EXACT_MAX_GROUP_SIZE rows and the total is at most EXACT_MAX_ROWS.
EXACT_MAX_GROUP_SIZE = 8
EXACT_MAX_ROWS = 1000


@any_class_names
def mann_whitney_by_class(
    df: DataFrame,
    measure: str,
    flags: Sequence[str],
    by: Sequence[str] = (),
    exact_side: int = EXACT_MAX_GROUP_SIZE,
    exact_rows: int = EXACT_MAX_ROWS,
) -> DataFrame:
    """Run a Mann-Whitney U test for each flag in each class that has a non-missing ``measure``.

    Returns the same statistics as ``mann_whitney``, plus the ``method`` used. The method is ``exact`` if the smaller
    group has at most ``exact_side`` rows and both groups together have at most ``exact_rows``. The p-values then come
    from the full permutation distribution, with ties preserved. Otherwise the method is ``normal``. No test is run if
    either group is empty.
    """
    require_columns(df, [measure, *flags])
    keys = cols([*by, COLUMN_INDEX])
    exploded_flags = F.expr(
        f"posexplode(array({', '.join(map(number_sql, flags))})) AS ({COLUMN_INDEX}, side)"
    )
    long_df = df.filter(all_not_missing(df, [measure, *by])).select(
        *cols(by), number(measure).alias(VALUE), exploded_flags
    )
    counts_df = long_df.groupBy(*keys, VALUE).agg(
        F.expr("count_if(side = 0) AS n0"), F.expr("count_if(side = 1) AS n1")
    )
    blocks_df = counts_df.repartitionByRange(*keys, VALUE).withColumn(
        "block", F.spark_partition_id()
    )

    row_count = col("n0") + col("n1")
    per_value_stats = {
        "u": col("n0") * (col("n1") / 2),
        "cubes": F.pow(row_count, 3),
        "ties": F.array_remove(F.array(row_count), 0),
    }
    block_stats_df = _merge_runs(
        blocks_df.withColumns(per_value_stats),
        [*by, COLUMN_INDEX, "block"],
        VALUE,
        exact_rows,
    )
    test_stats_df = _merge_runs(
        block_stats_df, [*by, COLUMN_INDEX], "block", exact_rows
    )

    has_both_groups = F.least("n0", "n1") > 0
    is_exact = (F.least("n0", "n1") <= exact_side) & (row_count <= exact_rows)
    p_values = rank_sum_p_values(
        col("n0"), col("n1"), col("u"), col("cubes"), F.when(is_exact, col("ties"))
    )
    # Exact tests are expensive relative to their row size, so stop Spark from coalescing them into one task.
    repartitioned_df = test_stats_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    return repartitioned_df.withColumn("tails", p_values).select(
        *cols(by),
        column_name_from_index(flags),
        "n0",
        "n1",
        F.when(has_both_groups, col("u")).alias("u"),
        F.when(has_both_groups, F.when(is_exact, "exact").otherwise("normal")).alias(
            "method"
        ),
        "tails.*",
    )


def _merge_runs(
    runs_df: DataFrame, keys: Sequence[str], order_by: str, exact_rows: int
) -> DataFrame:
    """Merge the partial statistics of consecutive runs of sorted values into one row per key.

    Each run has the group sizes ``n0`` and ``n1``, its own ``u`` statistic and the sum of its cubed tie sizes in
    ``cubes``. It also keeps the individual tie sizes in ``ties`` while it is small enough for an exact test.
    """
    running_window = (
        Window.partitionBy(cols(keys))
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_n1 = F.sum("n1").over(running_window) - col("n1")
    running_count = F.sum(col("n0") + col("n1")).over(running_window)
    cumulative_df = runs_df.withColumns(
        {
            "beaten": preceding_n1.cast("double"),
            "ties": F.when(running_count <= exact_rows, col("ties")),
        }
    )
    ordered_ties = F.sort_array(
        F.collect_list(F.when(F.size("ties") > 0, F.struct(order_by, "ties")))
    )
    return cumulative_df.groupBy(cols(keys)).agg(
        F.sum(col("u") + col("n0") * col("beaten")).alias("u"),
        F.flatten(ordered_ties["ties"]).alias("ties"),
        *(F.sum(name).alias(name) for name in ("n0", "n1", "cubes")),
    )

"""Freshness checks that detect a stalled sales feed before all of a business's buyers appear inactive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit

from washline.clock import DEFAULT_AS_OF, day_start, run_day
from washline.functions.columns import alias_expressions
from washline.functions.dates import local_day
from washline.sources.inputs import InputSource, Inputs

# The baseline sales rate is measured over the four weeks ending on the business's last sale.
BASELINE_DAYS = 28

# A feed is stalled once this many expected sales are missing. Such a gap occurs by chance about 1 in 22,000 times.
MISSING_SALES_THRESHOLD = 10


def sales_freshness(
    sales: DataFrame,
    customers: DataFrame,
    as_of: datetime,
    stall_threshold: int = MISSING_SALES_THRESHOLD,
) -> DataFrame:
    """Return each business's last sale day before the run day, the full days since, and the sales expected in that gap.

    A business is ``stalled`` if its expected sales reach ``stall_threshold``, or if it has customers but no sales
    before the run day.
    """
    daily_counts = (
        sales.filter(col("sold_at") < day_start(run_day(as_of)))
        .groupBy("cnpj", local_day("sold_at").alias("day"))
        .agg(*alias_expressions(n_sales="count(*)"))
    )
    baseline = (
        daily_counts.selectExpr(
            "*", "max(day) OVER (PARTITION BY cnpj) AS last_sale_day"
        )
        .filter(f"datediff(last_sale_day, day) < {BASELINE_DAYS}")
        .groupBy("cnpj", "last_sale_day")
        .agg(*alias_expressions(n_baseline="sum(n_sales)"))
    )
    return (
        baseline.join(customers.select("cnpj").distinct(), "cnpj", "full")
        .withColumn("silent_days", datediff(lit(run_day(as_of, -1)), "last_sale_day"))
        .withColumn(
            "expected_sales", expr(f"n_baseline * silent_days / {BASELINE_DAYS}")
        )
        .selectExpr(
            "* EXCEPT (n_baseline)",
            f"(expected_sales < {stall_threshold}) IS NOT TRUE AS stalled",
        )
    )


def sales_freshness_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check the freshness of each business's sales feed before the daily run.

    A broken export fails silently and causes active customers to receive reactivation messages. Returns one row per
    business with a ``stalled`` flag.
    """
    inputs = Inputs.of(spark, data)
    return sales_freshness(inputs.sales(), inputs.customers(), as_of)

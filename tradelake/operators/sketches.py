"""Fast approximate dashboards: distinct exporters, value quantiles, heavy products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.numbers import is_finite
from tradelake.schema import PERIOD

# HLL sketch size (log2 of buckets); 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14
# percentile_approx accuracy; rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_exporters(silver: DataFrame) -> DataFrame:
    """Approximate distinct raw exporter ids per month (NULL and empty excluded).

    HLL sketches are mergeable, so monthly sketches can also be unioned
    across batches or months without rescanning lines; in its small-count
    mode the sketch counts exactly.
    """
    ids = F.when(F.coalesce(F.col("nit_exportador"), F.lit("")) != "", F.col("nit_exportador"))
    sketch = silver.groupBy(PERIOD).agg(F.hll_sketch_agg(ids, HLL_LG_K).alias("sketch"))
    return sketch.select(PERIOD, F.hll_sketch_estimate("sketch").cast("long").alias("approx_exporters"))


def approx_line_value_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of finite USD values per month (exact n)."""
    usd = F.col("valor_fob_usd_num")
    finite = F.when(is_finite(usd), usd)
    q = F.percentile_approx(finite, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return silver.groupBy(PERIOD).agg(F.count(finite).alias("n"), q.alias("q")).select(
        PERIOD, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_products(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Subheadings on at least ``min_share`` of all lines with a subheading.

    One scan: a partial aggregation per task reduces lines to one row per
    subheading before the shuffle, so the counts are exact (zero error) at
    the cost of a count-per-key table bounded by the number of codes. The
    line total N is a scalar subquery over that table.
    """
    counts = silver.where(F.col("subpartida").isNotNull()).groupBy("subpartida").agg(
        F.count(F.lit(1)).alias("approx_lines")
    )
    total = counts.agg(F.sum("approx_lines")).scalar()
    shares = counts.select("subpartida", "approx_lines", (F.col("approx_lines") / total).alias("share"))
    return shares.where(F.col("share") >= min_share)

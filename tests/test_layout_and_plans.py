import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.layout import zorder
from ledgerline.plans.common import builds
from ledgerline.plans.layout import compact_dimension_files, files_touched
from ledgerline.sources.storage import data_file_stats


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zorder_keeps_rows_and_skips_files(spark, small, scratch):
    fact = builds(spark, small, "2024-06-30").fact_sales().checkpoint()
    path = f"{scratch}/clustered"
    zorder(fact, ["date_key", "product_sk"], 8) \
        .write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, fact.collect()))
    files = data_file_stats(spark, path).files
    some = fact.filter(F.col("product_sk").isNotNull()).first()
    assert files_touched(spark, path, "date_key", some.date_key) < files
    assert files_touched(spark, path, "product_sk", some.product_sk) < files


def test_zorder_skips_files_on_skewed_keys(spark, scratch):
    """A third of the rows share one product, one product number lies far off, some are missing."""
    rows = spark.range(20000).select(
        (20240101 + F.col("id") % 28).cast("int").alias("date_key"),
        F.when(F.col("id") % 3 == 0, 500).when(F.col("id") == 1, 10**12)
         .when(F.col("id") % 100 != 1, F.xxhash64("id") % 1000).alias("product_sk"), "id")
    zorder(rows, ["date_key", "product_sk"], 16).write.parquet(f"{scratch}/skewed")
    assert sorted(spark.read.parquet(f"{scratch}/skewed").collect(), key=lambda r: r.id) == rows.collect()
    assert data_file_stats(spark, f"{scratch}/skewed").files == 16
    spans = spark.read.parquet(f"{scratch}/skewed").groupBy(F.input_file_name()).agg(
        F.min("product_sk"), F.max("product_sk")).collect()
    touched = [sum(low <= product <= high for _, low, high in spans) for product in range(-950, 1000, 50)]
    # Buckets of equal width would put all but one row into the same one, and every file would be touched.
    assert max(touched) < 16 and sum(touched) / len(touched) < 16 * 2 / 3


def test_zorder_of_empty_and_missing_values(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2)], "a bigint, b int")
    assert sorted(zorder(rows, ["a", "b"], 2).collect(), key=str) == sorted(rows.collect(), key=str)
    assert zorder(rows.limit(0), ["a", "b"], 2).count() == 0


def test_plans_push_filters_and_avoid_python(spark, small):
    b = builds(spark, small, dt.date(2024, 6, 30))
    silver = b.silver_orders()
    plan = _plan(silver)
    assert "PushedFilters: [IsNotNull(landed_at), LessThan(landed_at" in plan
    fact_plan = _plan(b.fact_sales())
    for forbidden in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in fact_plan
    # The top-1 per order is limited per key before the shuffle.
    assert "WindowGroupLimit" in plan

"""Results that grow by what is new: streamed influence and profiles that add up. All rows are made up."""

import random

import pyarrow.parquet as pq

from loadstar.operators.profiling import add_profiles, column_profiles
from loadstar.plans.campaign import influence_report_of
from loadstar.plans.reference_sql import reference_sql
from loadstar.plans.warehouse_load import combine_export_profiles
from loadstar.streaming.influence import current_influence, keep_influence, stream_informational_influence
from pyspark.sql import functions as F
from tests.builders import OFFER_SCHEMA, event_frame
from tests.oracle import assert_same_rows


def test_streamed_influence_equals_the_report_after_every_batch(spark, out_dir):
    draw = random.Random(6)
    offers = spark.createDataFrame([(1, "informational", 0, 0, 10), (2, "informational", 0, 0, 30), (3, "bogo", 1, 1, 24)], OFFER_SCHEMA)
    events = event_frame(spark, [(kind, draw.randint(1, 4), None if kind == "transaction" else draw.randint(1, 3), draw.randint(0, 120))
                                 for kind in draw.choices(["offer viewed", "transaction", "offer received"], k=120)]).cache()
    landing, seen = f"{out_dir}/landing", None
    (spark.range(0).write.parquet(landing))
    for k in range(3):
        # Every part repeats some events of the others, and times are in no order.
        part = events.where((F.col("event_id") * 7 % 3 == k) | (F.col("event_id") % 11 == 0))
        pq.write_table(part.toArrow(), f"{landing}/{k}.parquet")
        seen = part if seen is None else seen.union(part)
        keep_influence(spark, f"{landing}/[0-9].parquet", offers, f"{out_dir}/work").awaitTermination()
        assert current_influence(spark, offers, f"{out_dir}/work").collect() == influence_report_of(offers, seen.distinct()).collect()


def test_streamed_report_matches_its_statement(spark, data_dir):
    assert_same_rows(stream_informational_influence(spark, data_dir), reference_sql("stream_informational_influence"), data_dir, ordered=True)


def test_profiles_add_up(spark, data_dir):
    halves = [spark.range(k, k + 3000).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("n"), F.repeat(F.lit("é"), F.col("id").cast("int") % 7).alias("t"))
              for k in (0, 2000)]
    both = add_profiles(column_profiles(halves[0], ["n", "t"]).union(column_profiles(halves[1], ["n", "t"])))
    rows = {r[0]: tuple(r)[1:] for r in both.withColumn("distinct_sketch", F.hll_sketch_estimate("distinct_sketch")).collect()}
    assert rows["n"][:4] == (6000, 600, None, None) and abs(rows["n"][4] - 4500) <= 0.03 * 4500
    assert rows["t"] == (6000, 0, 0, 6, 7)
    exports = {(r["export_name"], r["column_name"]): r for r in combine_export_profiles(spark, data_dir).collect()}
    assert len(exports) == 3 * 29
    for (name, column), row in exports.items():
        if name == "all":
            assert row["null_count"] == sum(exports[x, column]["null_count"] for x in ("export_lines", "export_updates"))
            assert row["approx_distinct"] >= exports["export_lines", column]["approx_distinct"]

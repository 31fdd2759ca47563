"""Properties: text cleanup agrees with Python, results do not depend on partitioning."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadstar.functions.text import WHITESPACE, strip, title_case
from loadstar.plans import campaign

SPACES = st.sampled_from(list(WHITESPACE))
WORDS = st.text(alphabet=string.ascii_letters + "-' .1ɛɔƐƆ", max_size=20)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.lists(SPACES, max_size=3), WORDS, st.lists(SPACES, max_size=3)),
                min_size=1, max_size=20))
def test_strip_and_title_case_agree_with_python(spark, parts):
    texts = ["".join(a) + w + "".join(b) for a, w, b in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strip(F.col("t")).alias("s"), title_case(strip(F.col("t"))).alias("c")).collect()
    assert [r["s"] for r in rows] == [t.strip() for t in texts]
    assert [r["c"] for r in rows] == [t.strip().title() for t in texts]
    again = spark.createDataFrame([(r["c"],) for r in rows], "t string") \
        .select(title_case(strip(F.col("t")))).collect()
    assert [r[0] for r in again] == [r["c"] for r in rows]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(sorted((tuple(r) for r in campaign.influence_by_age_group(spark, data_dir).collect()),
                              key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_late_event_audit_ignores_the_session_time_zone(spark):
    from loadstar.streaming.events import late_events
    from tests.builders import event_frame
    events = event_frame(spark, [("transaction", 1, None, 0), ("transaction", 2, None, 30)]) \
        .withColumn("logged_at", F.col("logged_at") + F.expr("INTERVAL 2 DAYS"))
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted((r["event_id"], r["lateness_seconds"]) for r in late_events(events).collect()))
    spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == [(1, 2 * 86400 + 300), (2, 2 * 86400 + 300)]

import pytest

from loadstar.plans import campaign
from loadstar.plans.reference_sql import reference_sql
from tests.oracle import assert_same_rows

ORDERED = {"offer_summary", "top_offers", "top_offers_preview", "income_distribution",
           "age_distribution", "informational_influence", "offer_influence_all_types"}

QUERIES = ["offer_summary", "top_offers", "top_offers_preview", "informational_influence",
           "offer_influence_all_types", "influence_by_age_group", "influence_window_pairs",
           "clear_age_sentinel", "income_buckets", "age_groups", "income_distribution",
           "age_distribution", "sentinel_audit", "event_day_hour", "event_time_interval",
           "time_feature_audit", "transactions_by_hour_of_day", "event_type_counts",
           "event_column_ranges", "daily_event_activity", "customer_offer_journey",
           "member_activity_summary", "offer_funnel_by_demographic", "orphan_offer_events",
           "offer_response_latency", "completions_without_view", "attribute_purchases_to_offers"]


@pytest.mark.parametrize("name", ["offer_summary", "informational_influence", "influence_by_age_group",
                                  "member_activity_summary", "orphan_offer_events"])
def test_odd_tables(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(campaign, name)(spark, odd)
    assert_same_rows(df, reference_sql(name), odd, ordered=name in ORDERED)

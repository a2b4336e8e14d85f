"""Every report with an SQL statement of its result equals that SQL on the stored tables."""

from __future__ import annotations

import pytest

from shoplens.plans import blocking, ratings, reviews, traffic
from tests.oracle import assert_same_rows

CASES = [
    (traffic.run_ip_activity, traffic.IP_ACTIVITY_SQL),
    (traffic.run_ip_activity_by_day, traffic.IP_ACTIVITY_BY_DAY_SQL),
    (traffic.run_suspicious_ips, traffic.SUSPICIOUS_IPS_SQL),
    (traffic.run_distinct_ips_per_day, traffic.DISTINCT_IPS_PER_DAY_SQL),
    (traffic.run_device_share, traffic.DEVICE_SHARE_SQL),
    (traffic.run_item_window_counts, traffic.ITEM_WINDOW_COUNTS_SQL),
    (traffic.run_top_items_per_window, traffic.TOP_ITEMS_PER_WINDOW_SQL),
    (traffic.run_popularity_alerts, traffic.POPULARITY_ALERTS_SQL),
    (traffic.run_top_catalog_items_per_window, traffic.TOP_CATALOG_ITEMS_PER_WINDOW_SQL),
    (traffic.run_top_categories_per_window, traffic.TOP_CATEGORIES_PER_WINDOW_SQL),
    (traffic.run_top_items_by_arrival, traffic.TOP_ITEMS_BY_ARRIVAL_SQL),
    (traffic.run_late_views_per_window, traffic.LATE_VIEWS_PER_WINDOW_SQL),
    (traffic.run_views_with_item_details, traffic.VIEWS_WITH_ITEM_DETAILS_SQL),
    (traffic.run_views_missing_catalog, traffic.VIEWS_MISSING_CATALOG_SQL),
    (traffic.run_conform_views, traffic.CONFORM_VIEWS_SQL),
    (traffic.run_conform_catalog, traffic.CONFORM_CATALOG_SQL),
    (blocking.run_active_blocklist, blocking.ACTIVE_BLOCKLIST_SQL),
    (blocking.run_upsert_blocklist, blocking.UPSERT_BLOCKLIST_SQL),
    (blocking.run_blocked_ips_seen, blocking.BLOCKED_IPS_SEEN_SQL),
    (blocking.run_tag_blocked_views, blocking.TAG_BLOCKED_VIEWS_SQL),
    (blocking.run_drop_blocked_views, blocking.DROP_BLOCKED_VIEWS_SQL),
    (blocking.run_archived_device_share, blocking.ARCHIVED_DEVICE_SHARE_SQL),
    (blocking.run_blocked_traffic_by_day, blocking.BLOCKED_TRAFFIC_BY_DAY_SQL),
    (blocking.run_refresh_blocklist, blocking.REFRESH_BLOCKLIST_SQL),
    (blocking.run_backfill_blocklist, blocking.BACKFILL_BLOCKLIST_SQL),
    (blocking.run_scrub_bot_views, blocking.SCRUB_BOT_VIEWS_SQL),
    (reviews.run_average_ratings, reviews.AVERAGE_RATINGS_SQL),
    (reviews.run_drop_blank_reviews, reviews.DROP_BLANK_REVIEWS_SQL),
    (reviews.run_review_full_text, reviews.REVIEW_FULL_TEXT_SQL),
    (reviews.run_clean_spam_corpus, reviews.CLEAN_SPAM_CORPUS_SQL),
    (ratings.run_rating_upsert_changes, ratings.RATING_UPSERT_CHANGES_SQL),
    (ratings.run_publish_ratings, ratings.PUBLISH_RATINGS_SQL),
    (blocking.run_blocklist_hit_rate, blocking.BLOCKLIST_HIT_RATE_SQL),
    (reviews.run_ratings_by_category, reviews.RATINGS_BY_CATEGORY_SQL),
    (traffic.run_view_sessions, traffic.VIEW_SESSIONS_SQL),
    (reviews.run_reviews_with_last_view, reviews.REVIEWS_WITH_LAST_VIEW_SQL),
    (blocking.run_device_share_by_day, blocking.DEVICE_SHARE_BY_DAY_SQL),
    (traffic.run_also_viewed_items, traffic.ALSO_VIEWED_ITEMS_SQL),
    (traffic.run_item_day_facts, traffic.ITEM_DAY_FACTS_SQL),
    (traffic.run_burst_ips, traffic.BURST_IPS_SQL),
    (traffic.run_item_surges, traffic.ITEM_SURGES_SQL),
    (traffic.run_traffic_totals, traffic.TRAFFIC_TOTALS_SQL),
    (traffic.run_visitor_retention, traffic.VISITOR_RETENTION_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, run, sql):
    assert_same_rows(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, run, sql):
    assert_same_rows(run(spark, odd), odd, sql)


ZONE_CASES = [c for c in CASES if c[0] in (
    traffic.run_ip_activity_by_day, traffic.run_top_items_per_window,
    traffic.run_late_views_per_window, blocking.run_blocked_traffic_by_day,
    blocking.run_backfill_blocklist, blocking.run_refresh_blocklist,
    traffic.run_distinct_ips_per_day)]


@pytest.mark.parametrize("run, sql", ZONE_CASES, ids=[c[0].__name__ for c in ZONE_CASES])
def test_results_do_not_depend_on_session_zone(spark, sf001, run, sql):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(run(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

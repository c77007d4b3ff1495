"""Results do not depend on the session time zone."""

import pytest
from dealscope.streaming import alerts
from dealscope.sources.tables import Tables


def test_cooldown_instants_in_another_zone(spark, sf001):
    checks = Tables(spark, sf001).wishlist_checks
    utc = sorted((r.steam_id, r.appid, r.ts.timestamp()) for r in
                 alerts.cooldown_batch(alerts.qualifying_checks(checks)).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted((r.steam_id, r.appid, r.ts.timestamp()) for r in
                       alerts.cooldown_batch(alerts.qualifying_checks(checks)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other

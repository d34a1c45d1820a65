"""Daily totals, standings, difficulty, engagement and influence: independent SQL and hand-worked cases."""

from __future__ import annotations

import pytest

from scoreline.plans import activity, coding_sql, medals, medals_sql, reach, social_sql
from tests.helpers import assert_same_as_sql, log_rows, write_tables

QUERIES = {
    activity.contributor_activity: coding_sql.CONTRIBUTOR_ACTIVITY,
    activity.user_rating_history: coding_sql.USER_RATING_HISTORY,
    activity.season_standings: coding_sql.SEASON_STANDINGS,
    activity.problem_difficulty: coding_sql.PROBLEM_DIFFICULTY,
    medals.country_medal_table: medals_sql.COUNTRY_MEDAL_TABLE,
    reach.post_engagement: social_sql.POST_ENGAGEMENT,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_matches_independent_sql(spark, data_root, query):
    assert_same_as_sql(query(spark, f"{data_root}/odd"), f"{data_root}/odd", QUERIES[query])


def test_influence_of_a_small_feed(spark, scratch):
    # Made-up feed: b and c react to a, a reacts to nobody, d only to itself.
    lines = ["like b a 1", "like b a 1", "comment c a 2 'x'", "like d d 3", "EOF", "like a b 1"]
    folder = write_tables(spark, scratch, social_log=log_rows(lines))
    got = {r.account: r.influence for r in reach.social_influence(spark, folder).collect()}
    low, n, d = {}, 4, 0.85
    for _ in range(200):
        low = low or dict.fromkeys("abcd", 1 / n)
        idle = (low["a"] + low["d"]) / n
        low = {k: (1 - d) / n + d * (idle + (low["b"] + low["c"] if k == "a" else 0)) for k in "abcd"}
    assert got == pytest.approx(low) and sum(got.values()) == pytest.approx(1)


def test_a_round_of_influence_shuffles_only_the_shares_given(spark, scratch, monkeypatch):
    # Made-up feed.
    folder = write_tables(spark, scratch, social_log=log_rows(["like b a 1", "like c a 1", "like a b 2", "like c b 2", "EOF"]))
    frame, plans = type(spark.range(1)), []
    real = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or real(rows))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert reach.social_influence(spark, folder, exact_to=0.1).count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    rounds = plans[2:]  # the first two deal out links and accounts
    assert rounds and {plan.count("Exchange hashpartitioning") for plan in rounds} == {1}


def test_no_reactions_give_no_influence(spark, scratch):
    assert reach.social_influence(spark, write_tables(spark, scratch, social_log=log_rows(["EOF"]))).count() == 0


def test_days_are_utc_days_in_any_time_zone(spark, data_root):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_as_sql(activity.contributor_activity(spark, f"{data_root}/odd"), f"{data_root}/odd", coding_sql.CONTRIBUTOR_ACTIVITY)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_standings_hold_points_beyond_64_bits(spark, scratch):
    # Made-up lines: each submission gives about 7.5e18 points, so u1's total exceeds 64 bits.
    line = "competition c1 {} p1 DP Hard s1 Passed C 1000 -100000000000000000"
    folder = write_tables(spark, scratch, coding_log=log_rows([line.format("u1"), line.format("u1"), line.format("u2"), "EOF"]))
    got = {r.user_id: (r.wins, r.best_place) for r in activity.season_standings(spark, folder).collect()}
    assert got == {"u1": (1, 1), "u2": (0, 2)}

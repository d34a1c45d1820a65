"""Coding-platform queries against independent SQL on the shipped tables."""

from __future__ import annotations

import pytest

from scoreline.plans import coding, coding_sql
from tests.helpers import assert_same_as_sql

QUERIES = [
    "scan_coding_lines", "tokenize_coding_lines", "broadcast_unrouted", "cut_at_eof",
    "late_events_after_eof", "eof_barrier", "parse_problems", "parse_competitions", "parse_solutions",
    "parse_rated_submissions", "submission_points", "rating_deltas",
    "language_counts", "category_pass_rates", "most_used_languages", "hardest_categories",
    "competition_leaderboard", "user_ratings", "user_ratings_ordered", "user_upvotes", "best_contributors",
    "user_stats", "language_pass_rates", "competition_activity",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_independent_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_as_sql(getattr(coding, name)(spark, data_dir), data_dir, getattr(coding_sql, name.upper()))

"""Social fan-out against independent SQL, and the hand-worked routing case."""

from __future__ import annotations

import pytest

from scoreline.plans import social, social_sql
from tests.helpers import assert_same_as_sql, log_rows, write_tables

QUERIES = ["scan_social_lines", "parse_social_events", "comment_payloads", "like_payloads",
           "social_stop_markers", "social_fanout", "social_owner_activity",
           "late_social_events"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_independent_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_as_sql(getattr(social, name)(spark, data_dir), data_dir, getattr(social_sql, name.upper()))


def test_hand_worked_fanout(spark, scratch):
    # Made-up feed lines for the test, with CR endings, a blank line and lines after the marker.
    lines = ['comment @a @b 1 "nice  shot "\r', "like @a @b 1", "share @a @b 2 @c @d @c", "EOF\r",
             "like @z @b 1", 'comment @a @b 3', "   "]
    folder = write_tables(spark, scratch, social_log=log_rows(lines))
    got = {(r.topic, r.line_id): (r.payload, r.is_stop) for r in social.social_fanout(spark, folder).collect()}
    assert got == {
        ("comments", 1): (["@b", "1", "nice  shot "], False),
        ("all", 1): (["comment", "@a", "@b", "1", "nice  shot "], False),
        ("likes", 2): (["@b", "1"], False),
        ("all", 2): (["like", "@a", "@b", "1"], False),
        ("all", 3): (["share", "@a", "@b", "2", "@c @d @c"], False),
        ("comments", 4): (None, True), ("likes", 4): (None, True), ("all", 4): (None, True),
    }
    [stop] = social.social_stop_markers(spark, folder).collect()
    assert (stop.marker_line_id, stop.dropped) == (4, 2)


def test_fanout_job_writes_json_messages_with_stop_last(spark, data_root, scratch):
    import json
    out = f"{scratch}/topics"
    social.run_social_fanout(spark, f"{data_root}/odd/social_log.parquet", out)
    written = spark.read.parquet(out)
    for topic in ("comments", "likes", "all"):
        rows = written.filter(f"topic = '{topic}'").orderBy("received_at", "line_id", "is_stop").collect()
        assert rows[-1].is_stop and rows[-1].message == '"stop"'
        assert sum(r.is_stop for r in rows) == 1
        assert all(isinstance(json.loads(r.message), list) for r in rows[:-1])

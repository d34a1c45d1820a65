"""Independent SQL (DuckDB dialect) for the social fan-out queries, used to test them."""

_WS = r"[\t\n\x0B\f\r\p{Zs}]"

# Split into at most five parts: the fifth keeps the rest with its inner spacing.
_SCAN = rf"""trimmed AS (
  SELECT line_id, received_at, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS value FROM social_log),
heads AS (
  SELECT *, regexp_extract(value, '^([^\t\n\x0B\f\r\p{{Zs}}]+({_WS}+[^\t\n\x0B\f\r\p{{Zs}}]+){{0,3}})', 1) AS head
  FROM trimmed WHERE value <> ''),
split AS (
  SELECT line_id, received_at, value,
         CASE WHEN length(head) < length(value)
              THEN list_append(string_split_regex(head, '{_WS}+'),
                               regexp_replace(substr(value, length(head) + 1), '^{_WS}+', ''))
              ELSE string_split_regex(head, '{_WS}+') END AS parts
  FROM heads),
lines AS (SELECT *, parts[1] AS kind FROM split),
marker AS (SELECT received_at AS m_at, line_id AS m_id FROM lines WHERE kind = 'EOF'
           ORDER BY received_at, line_id LIMIT 1),
feed AS (SELECT l.* FROM lines l LEFT JOIN marker ON true
         WHERE m_at IS NULL OR l.received_at < m_at OR (l.received_at = m_at AND l.line_id < m_id)),
events AS (
  SELECT line_id, kind, parts, parts[2] AS actor, parts[3] AS owner, parts[4] AS post_id,
         CASE WHEN kind = 'comment' THEN substr(parts[5], 2, greatest(length(parts[5]) - 2, 0))
              ELSE parts[5] END AS rest
  FROM feed WHERE kind <> 'comment' OR len(parts) >= 5)"""

SCAN_SOCIAL_LINES = f"WITH {_SCAN} SELECT line_id, received_at, value, parts, kind FROM feed"
PARSE_SOCIAL_EVENTS = f"WITH {_SCAN} SELECT line_id, kind, actor, owner, post_id, rest FROM events"
COMMENT_PAYLOADS = f"WITH {_SCAN} SELECT line_id, [owner, post_id, rest] AS payload FROM events WHERE kind = 'comment'"
LIKE_PAYLOADS = f"WITH {_SCAN} SELECT line_id, parts[3:] AS payload FROM feed WHERE kind = 'like'"
SOCIAL_STOP_MARKERS = f"""WITH {_SCAN}
SELECT m_id AS marker_line_id, m_at AS marker_at,
       (SELECT count(*) FROM lines WHERE received_at > m_at OR (received_at = m_at AND line_id >= m_id)) - 1
       AS dropped
FROM marker"""
SOCIAL_FANOUT = f"""WITH {_SCAN}
SELECT 'comments' AS topic, line_id, [owner, post_id, rest] AS payload, false AS is_stop FROM events
WHERE kind = 'comment'
UNION ALL SELECT 'likes', line_id, parts[3:], false FROM feed WHERE kind = 'like'
UNION ALL SELECT 'all', line_id, CASE WHEN kind = 'comment' THEN list_append(parts[1:4], rest) ELSE parts END, false
FROM events
UNION ALL SELECT t, m_id, NULL, true FROM marker, (SELECT unnest(['comments', 'likes', 'all']) AS t)"""
SOCIAL_OWNER_ACTIVITY = f"WITH {_SCAN} SELECT owner, kind, count(*) AS events FROM events GROUP BY owner, kind"
LATE_SOCIAL_EVENTS = f"""WITH {_SCAN}
SELECT kind, count(*) AS lines, min(received_at) AS first_at, max(received_at) AS last_at
FROM lines JOIN marker ON received_at > m_at OR (received_at = m_at AND line_id >= m_id) GROUP BY kind"""

# The streaming fan-out returns what the batch fan-out returns over the whole feed.
STREAM_SOCIAL_FANOUT = SOCIAL_FANOUT

POST_ENGAGEMENT = f"""WITH {_SCAN},
reactions AS (SELECT * FROM events WHERE kind IN ('comment', 'like', 'share') AND owner IS NOT NULL AND post_id IS NOT NULL),
recipients AS (SELECT owner, post_id, unnest(string_split_regex(rest, '{_WS}+')) AS recipient
               FROM reactions WHERE kind = 'share'),
reached AS (SELECT owner, post_id, count(DISTINCT recipient) AS reached FROM recipients WHERE recipient <> '' GROUP BY ALL)
SELECT r.owner, r.post_id, count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'like') AS likes, count(*) FILTER (WHERE kind = 'share') AS shares,
       count(DISTINCT actor) AS actors, coalesce(max(reached), 0) AS reached
FROM reactions r LEFT JOIN reached s ON r.owner = s.owner AND r.post_id = s.post_id GROUP BY r.owner, r.post_id"""

"""Independent SQL (DuckDB dialect) for the coding-platform queries, used to test them.

Each constant reads the raw table ``coding_log`` and states what the query of the
same name returns, written independently of the Spark code: markers are found
with ORDER BY ... LIMIT 1, exact fraction ties with cross-multiplication, and
the ordered rating with a left fold over the user's deltas in arrival order.
"""

_WS = r"[\t\n\x0B\f\r\p{Zs}]"

_SCAN = rf"""trimmed AS (
  SELECT line_id, received_at, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS value FROM coding_log),
scan AS (
  SELECT line_id, received_at, value, string_split_regex(value, '{_WS}+') AS tokens,
         string_split_regex(value, '{_WS}+')[1] AS kind
  FROM trimmed WHERE value <> ''),
m_end AS (SELECT received_at AS m_at, line_id AS m_id FROM scan WHERE value = 'EOF'
          ORDER BY received_at, line_id LIMIT 1),
m_top AS (SELECT received_at AS t_at, line_id AS t_id FROM scan WHERE kind = 'EOF'
          ORDER BY received_at, line_id LIMIT 1),
cut_end AS (SELECT s.* FROM scan s LEFT JOIN m_end ON true
            WHERE m_at IS NULL OR s.received_at < m_at OR (s.received_at = m_at AND s.line_id < m_id)),
cut_top AS (SELECT s.* FROM scan s LEFT JOIN m_top ON true
            WHERE t_at IS NULL OR s.received_at < t_at OR (s.received_at = t_at AND s.line_id < t_id))"""


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _dbl(x: str) -> str:
    d = f"TRY_CAST({x} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite({d}) THEN {d} END)")


_RT = "(CASE WHEN kind = 'problem' THEN tokens[9] ELSE tokens[10] END)"

_REASONS = f"""reasons AS (
  SELECT line_id, value, 'problem_stats' AS analysis,
         CASE WHEN len(tokens) <> 9 THEN 'token_count' END AS reason
  FROM cut_end WHERE kind = 'problem'
  UNION ALL
  SELECT line_id, value, 'leaderboard',
         CASE WHEN len(tokens) < 11 THEN 'token_count'
              WHEN {_int('tokens[10]')} IS NULL OR {_int('tokens[11]')} IS NULL THEN 'bad_number' END
  FROM cut_end WHERE kind = 'competition'
  UNION ALL
  SELECT line_id, value, 'ratings',
         CASE WHEN len(tokens) < (CASE WHEN kind = 'problem' THEN 9 ELSE 10 END) THEN 'token_count'
              WHEN {_dbl(_RT)} IS NULL THEN 'bad_number'
              WHEN {_dbl(_RT)} = 0 THEN 'zero_runtime' END
  FROM cut_top WHERE kind IN ('problem', 'competition')
  UNION ALL
  SELECT line_id, value, 'upvotes',
         CASE WHEN len(tokens) < 5 THEN 'token_count' WHEN {_int('tokens[5]')} IS NULL THEN 'bad_number' END
  FROM cut_top WHERE kind = 'solution')"""

_PROBLEMS = """problems AS (
  SELECT line_id, tokens[2] AS user_id, tokens[3] AS problem_id, tokens[4] AS category, tokens[5] AS difficulty,
         tokens[6] AS submission_id, tokens[7] AS status, tokens[8] AS language, tokens[9] AS runtime
  FROM cut_end WHERE kind = 'problem' AND len(tokens) = 9)"""

_COMPETITIONS = f"""competitions AS (
  SELECT line_id, tokens[2] AS comp_id, tokens[3] AS user_id, tokens[4] AS problem_id, tokens[5] AS category,
         tokens[6] AS difficulty, tokens[7] AS submission_id, tokens[8] AS status, tokens[9] AS language,
         {_int('tokens[10]')} AS runtime, {_int('tokens[11]')} AS time_taken
  FROM cut_end WHERE kind = 'competition' AND len(tokens) >= 11
    AND {_int('tokens[10]')} IS NOT NULL AND {_int('tokens[11]')} IS NOT NULL)"""

_SOLUTIONS = f"""solutions AS (
  SELECT line_id, tokens[2] AS user_id, tokens[3] AS problem_id, tokens[4] AS submission_id,
         {_int('tokens[5]')} AS upvotes
  FROM cut_top WHERE kind = 'solution' AND len(tokens) >= 5 AND {_int('tokens[5]')} IS NOT NULL)"""

_RATED = f"""rated AS (
  SELECT line_id, received_at, kind AS source,
         CASE WHEN kind = 'problem' THEN tokens[2] ELSE tokens[3] END AS user_id,
         CASE WHEN kind = 'problem' THEN tokens[7] ELSE tokens[8] END AS status,
         CASE WHEN kind = 'problem' THEN tokens[5] ELSE tokens[6] END AS difficulty,
         {_dbl(_RT)} AS runtime
  FROM cut_top WHERE kind IN ('problem', 'competition')
    AND len(tokens) >= (CASE WHEN kind = 'problem' THEN 9 ELSE 10 END)
    AND {_dbl(_RT)} IS NOT NULL AND {_dbl(_RT)} <> 0)"""

_POINTS = """points AS (
  SELECT line_id, comp_id, user_id, CAST(trunc(
    CAST((CASE status WHEN 'Passed' THEN 100 WHEN 'TLE' THEN 20 ELSE 0 END)
       * (CASE difficulty WHEN 'Hard' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Easy' THEN 1 ELSE 0 END) AS DOUBLE)
    * greatest(CAST(1 AS DOUBLE), (CAST(1 AS DOUBLE) + CASE WHEN runtime > 0
        THEN CAST(10000 AS DOUBLE) / CAST(runtime AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
        - CAST(0.25 AS DOUBLE) * CAST(time_taken AS DOUBLE))) AS BIGINT) AS points
  FROM competitions)"""

_DELTAS = """deltas AS (
  SELECT line_id, received_at, source, user_id,
    CAST(32 AS DOUBLE) * ((CASE status WHEN 'Passed' THEN CAST(1 AS DOUBLE) WHEN 'TLE' THEN CAST(0.2 AS DOUBLE)
                                       WHEN 'Failed' THEN CAST(-0.3 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
                        * (CASE difficulty WHEN 'Hard' THEN CAST(1 AS DOUBLE) WHEN 'Medium' THEN CAST(0.7 AS DOUBLE)
                                       WHEN 'Easy' THEN CAST(0.3 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END))
    + CAST(10000 AS DOUBLE) / runtime AS delta
  FROM rated)"""

_RATINGS = """ratings AS (
  SELECT user_id, CAST(trunc(round(CAST(1200 AS DOUBLE) + sum(delta), 6)) AS BIGINT) AS rating
  FROM deltas GROUP BY user_id)"""

_UPVOTES = """upvotes AS (SELECT user_id, CAST(sum(upvotes) AS BIGINT) AS upvotes FROM solutions GROUP BY user_id)"""

_LANGS = """langs AS (SELECT language, count(*) AS submissions FROM problems GROUP BY language)"""

_RATES = """rates AS (
  SELECT category, count(*) FILTER (WHERE status = 'Passed') AS passed, count(*) AS total,
         CAST(count(*) FILTER (WHERE status = 'Passed') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS pass_ratio
  FROM problems GROUP BY category)"""

_BOARD = """board AS (SELECT comp_id, user_id, CAST(sum(points) AS BIGINT) AS points FROM points
                      GROUP BY comp_id, user_id)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join((_SCAN,) + parts) + "\n"


SCAN_CODING_LINES = _with() + "SELECT line_id, received_at, value, tokens, kind FROM scan"
TOKENIZE_CODING_LINES = _with() + "SELECT line_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM scan"
ROUTE_CODING_EVENTS = _with() + """SELECT t.topic, line_id, received_at, value FROM scan,
  (SELECT unnest(['problem', 'competition', 'solution']) AS topic) t
WHERE kind = t.topic OR kind NOT IN ('problem', 'competition', 'solution')"""
BROADCAST_UNROUTED = _with() + """SELECT line_id, received_at, value, kind FROM scan
WHERE kind NOT IN ('problem', 'competition', 'solution')"""
CUT_AT_EOF = _with() + """SELECT c.line_id, c.received_at, c.value, c.kind, m_id AS marker_line_id, m_at AS marker_at
FROM cut_end c LEFT JOIN m_end ON true"""
LATE_EVENTS_AFTER_EOF = _with() + """SELECT kind, count(*) AS lines, min(received_at) AS first_at, max(received_at) AS last_at
FROM scan JOIN m_end ON received_at > m_at OR (received_at = m_at AND line_id >= m_id) GROUP BY kind"""
EOF_BARRIER = _with() + """SELECT t.topic, t_id AS marker_line_id, t_at AS marker_at, (SELECT count(*) FROM m_top) > 0 AS is_final
FROM (SELECT unnest(['problem', 'competition', 'solution']) AS topic) t LEFT JOIN m_top ON true"""
PARSE_PROBLEMS = _with(_PROBLEMS) + "SELECT * FROM problems"
PARSE_COMPETITIONS = _with(_COMPETITIONS) + "SELECT * FROM competitions"
PARSE_SOLUTIONS = _with(_SOLUTIONS) + "SELECT * FROM solutions"
PARSE_RATED_SUBMISSIONS = _with(_RATED) + "SELECT line_id, source, user_id, status, difficulty, runtime FROM rated"
REJECTED_EVENTS = _with(_REASONS) + "SELECT line_id, analysis, reason, value FROM reasons WHERE reason IS NOT NULL"
REJECTION_SUMMARY = _with(_REASONS) + """SELECT a.analysis, CAST(NULL AS VARCHAR) AS reason,
  (SELECT count(*) FROM reasons r WHERE r.analysis = a.analysis AND r.reason IS NULL) AS accepted,
  CAST(NULL AS BIGINT) AS rejected
FROM (SELECT unnest(['problem_stats', 'leaderboard', 'ratings', 'upvotes']) AS analysis) a
UNION ALL
SELECT analysis, reason, CAST(NULL AS BIGINT), count(*) FROM reasons WHERE reason IS NOT NULL GROUP BY analysis, reason"""
SUBMISSION_POINTS = _with(_COMPETITIONS, _POINTS) + "SELECT * FROM points"
RATING_DELTAS = _with(_RATED, _DELTAS) + "SELECT line_id, source, user_id, delta FROM deltas"
LANGUAGE_COUNTS = _with(_PROBLEMS, _LANGS) + "SELECT * FROM langs"
CATEGORY_PASS_RATES = _with(_PROBLEMS, _RATES) + "SELECT * FROM rates"
MOST_USED_LANGUAGES = _with(_PROBLEMS, _LANGS) + """SELECT language, submissions,
  CAST(row_number() OVER (ORDER BY language) AS INTEGER) AS position
FROM langs WHERE submissions = (SELECT max(submissions) FROM langs)"""
HARDEST_CATEGORIES = _with(_PROBLEMS, _RATES) + """SELECT category, pass_ratio,
  CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM rates r WHERE NOT EXISTS (SELECT 1 FROM rates o
  WHERE CAST(o.passed AS HUGEINT) * r.total < CAST(r.passed AS HUGEINT) * o.total)"""
COMPETITION_LEADERBOARD = _with(_COMPETITIONS, _POINTS, _BOARD) + """SELECT comp_id, user_id, points,
  row_number() OVER (ORDER BY comp_id, user_id) AS position FROM board"""
USER_RATINGS = _with(_RATED, _DELTAS, _RATINGS) + "SELECT * FROM ratings"
USER_RATINGS_ORDERED = _with(_RATED, _DELTAS) + """SELECT user_id, CAST(trunc(list_reduce(
  list_prepend(CAST(1200 AS DOUBLE), list(delta ORDER BY received_at, line_id)), lambda a, b: a + b)) AS BIGINT)
  AS rating
FROM deltas GROUP BY user_id"""
USER_UPVOTES = _with(_SOLUTIONS, _UPVOTES) + "SELECT * FROM upvotes"
BEST_CONTRIBUTORS = _with(_SOLUTIONS, _UPVOTES) + """SELECT user_id, upvotes,
  CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS position
FROM upvotes WHERE upvotes = (SELECT max(upvotes) FROM upvotes)"""
USER_STATS = _with(_RATED, _DELTAS, _RATINGS, _SOLUTIONS, _UPVOTES) + """SELECT coalesce(r.user_id, u.user_id) AS user_id,
  r.rating, u.upvotes FROM ratings r FULL OUTER JOIN upvotes u ON r.user_id = u.user_id"""

_LANG_LIST = """(SELECT coalesce(list(language ORDER BY language), CAST([] AS VARCHAR[])) FROM langs
  WHERE submissions = (SELECT max(submissions) FROM langs))"""
_CAT_LIST = """(SELECT coalesce(list(category ORDER BY category), CAST([] AS VARCHAR[])) FROM rates r
  WHERE NOT EXISTS (SELECT 1 FROM rates o WHERE CAST(o.passed AS HUGEINT) * r.total < CAST(r.passed AS HUGEINT) * o.total))"""
_BOARD_MAP = """(SELECT coalesce(map_from_entries(list({'k': comp_id, 'v': users} ORDER BY comp_id)),
                          CAST(MAP {} AS MAP(VARCHAR, MAP(VARCHAR, BIGINT))))
  FROM (SELECT comp_id, map_from_entries(list({'k': user_id, 'v': points} ORDER BY user_id)) AS users
        FROM board GROUP BY comp_id))"""
_BEST_LIST = """(SELECT coalesce(list(user_id ORDER BY user_id), CAST([] AS VARCHAR[])) FROM upvotes
  WHERE upvotes = (SELECT max(upvotes) FROM upvotes))"""
_RATING_MAP = """(SELECT coalesce(map_from_entries(list({'k': user_id, 'v': rating} ORDER BY user_id)),
                          CAST(MAP {} AS MAP(VARCHAR, BIGINT))) FROM ratings)"""

PROBLEM_REPORT = _with(_PROBLEMS, _LANGS, _RATES) + f"""SELECT {_LANG_LIST} AS most_used_language,
  {_CAT_LIST} AS most_difficult_category, (SELECT count(*) FROM m_end) > 0 AS is_final"""
LEADERBOARD_REPORT = _with(_COMPETITIONS, _POINTS, _BOARD) + f"""SELECT {_BOARD_MAP} AS leaderboard,
  (SELECT count(*) FROM m_end) > 0 AS is_final"""
USER_REPORT = _with(_RATED, _DELTAS, _RATINGS, _SOLUTIONS, _UPVOTES) + f"""SELECT {_BEST_LIST} AS best_contributor,
  {_RATING_MAP} AS user_elo_rating, (SELECT count(*) FROM m_top) > 0 AS is_final"""
CODING_PLATFORM_REPORTS = _with(_PROBLEMS, _LANGS, _RATES, _COMPETITIONS, _POINTS, _BOARD, _RATED, _DELTAS,
                                _RATINGS, _SOLUTIONS, _UPVOTES) + f"""SELECT {_LANG_LIST} AS most_used_language,
  {_CAT_LIST} AS most_difficult_category, {_BOARD_MAP} AS leaderboard, {_BEST_LIST} AS best_contributor,
  {_RATING_MAP} AS user_elo_rating, (SELECT count(*) FROM m_end) > 0 AND (SELECT count(*) FROM m_top) > 0 AS is_final"""
LANGUAGE_PASS_RATES = _with(_PROBLEMS) + """SELECT language, count(*) FILTER (WHERE status = 'Passed') AS passed,
  count(*) AS total, CAST(count(*) FILTER (WHERE status = 'Passed') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS pass_ratio
FROM problems GROUP BY language"""
COMPETITION_ACTIVITY = _with(_COMPETITIONS) + """SELECT comp_id, count(*) AS submissions,
  count(DISTINCT user_id) AS users, count(*) FILTER (WHERE status = 'Passed') AS passed,
  CAST(count(*) FILTER (WHERE status = 'Passed') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS pass_ratio
FROM competitions GROUP BY comp_id"""

# The streaming forms return what the batch forms return over the whole log.
STREAM_ROUTE_CODING_EVENTS = ROUTE_CODING_EVENTS
STREAM_CUT_AT_EOF = _with() + "SELECT line_id, received_at, value, kind FROM cut_end"
STREAM_REJECTED_EVENTS = REJECTED_EVENTS
STREAM_PROBLEM_STATS = PROBLEM_REPORT
STREAM_LEADERBOARD = _with(_COMPETITIONS, _POINTS, _BOARD) + "SELECT comp_id, user_id, points FROM board"
STREAM_USER_STATS = USER_STATS

# Daily and per-problem views.
CONTRIBUTOR_ACTIVITY = _with(f"""daily AS (
  SELECT tokens[2] AS user_id, CAST(received_at AS DATE) AS day, count(*) AS solutions,
         CAST(sum({_int('tokens[5]')}) AS DECIMAL(38, 0)) AS upvotes
  FROM cut_top WHERE kind = 'solution' AND len(tokens) >= 5 AND {_int('tokens[5]')} IS NOT NULL GROUP BY ALL)""") + """
SELECT d.*, (SELECT CAST(sum(upvotes) AS DECIMAL(38, 0)) FROM daily e WHERE e.user_id = d.user_id AND e.day <= d.day)
       AS total_upvotes FROM daily d"""
USER_RATING_HISTORY = _with(_RATED, _DELTAS) + """
SELECT user_id, day, count(*) FILTER (WHERE on_day = day) AS submissions,
       CAST(trunc(round(CAST(1200 AS DOUBLE) + sum(delta), 6)) AS BIGINT) AS rating
FROM (SELECT user_id, CAST(received_at AS DATE) AS on_day, delta FROM deltas) x
JOIN (SELECT DISTINCT user_id, CAST(received_at AS DATE) AS day FROM deltas) y USING (user_id)
WHERE on_day <= day GROUP BY user_id, day"""
SEASON_STANDINGS = _with(_COMPETITIONS, _POINTS, _BOARD) + """
SELECT user_id, count(*) AS competitions, count(*) FILTER (WHERE place = 1) AS wins,
       count(*) FILTER (WHERE place <= 3) AS podiums, min(place) AS best_place
FROM (SELECT user_id, rank() OVER (PARTITION BY comp_id ORDER BY points DESC) AS place FROM board) p GROUP BY user_id"""
PROBLEM_DIFFICULTY = _with(f"""tries AS (
  SELECT DISTINCT tokens[3] AS problem_id, tokens[2] AS user_id, tokens[7] AS status, received_at, line_id
  FROM cut_end WHERE kind = 'problem' AND len(tokens) = 9),
counted AS (SELECT *, row_number() OVER (PARTITION BY problem_id, user_id ORDER BY received_at, line_id) AS attempt
            FROM tries),
users AS (SELECT problem_id, user_id, min(attempt) FILTER (WHERE status = 'Passed') AS needed FROM counted GROUP BY ALL)""") + """
SELECT problem_id, count(*) AS users, count(needed) AS solvers,
       CAST(count(needed) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS solve_rate, avg(needed) AS mean_attempts
FROM users GROUP BY problem_id"""

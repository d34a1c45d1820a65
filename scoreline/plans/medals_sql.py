"""Independent SQL (DuckDB dialect) for the medal queries, used to test them.

Each constant reads the raw tables ``athletes``, ``medals`` and ``coaches`` and
states what the query of the same name returns.  ``ß`` is spelled out before
upper-casing because DuckDB maps it to a single capital letter, not ``SS``.
"""


def _u(col: str) -> str:
    return f"upper(replace({col}, 'ß', 'SS'))"


_ENTRIES = f"""entries AS (
  SELECT {_u('id')} AS id, {_u('name')} AS name, dob, height_m, weight_kg, {_u('sport')} AS sport,
         {_u('country')} AS country, num_followers, num_articles, personal_best, {_u('event')} AS event,
         {_u('coach_id')} AS coach_id, year
  FROM athletes)"""

_POINTS = """CASE
    WHEN year = 2012 AND medal = 'GOLD' THEN 20 WHEN year = 2012 AND medal = 'SILVER' THEN 15
    WHEN year = 2012 AND medal = 'BRONZE' THEN 10
    WHEN year = 2016 AND medal = 'GOLD' THEN 12 WHEN year = 2016 AND medal = 'SILVER' THEN 8
    WHEN year = 2016 AND medal = 'BRONZE' THEN 6
    WHEN year = 2020 AND medal = 'GOLD' THEN 15 WHEN year = 2020 AND medal = 'SILVER' THEN 12
    WHEN year = 2020 AND medal = 'BRONZE' THEN 7 END"""

_MEDALS = f"""upper_medals AS (
  SELECT {_u('id')} AS id, {_u('sport')} AS sport, {_u('event')} AS event, year,
         {_u('country')} AS country, {_u('medal')} AS medal
  FROM medals),
clean AS (SELECT *, CAST({_POINTS} AS INTEGER) AS points FROM upper_medals)"""

_COACHES = f"""coach_rows AS (
  SELECT {_u('id')} AS id, {_u('name')} AS name, {_u('sport')} AS sport, age, years_of_experience,
         {_u('country')} AS country, {_u('contract_id')} AS contract_id,
         {_u('certification_committee')} AS certification_committee
  FROM coaches)"""

_MATCHED = """matched AS (
  SELECT m.id, m.sport, m.year, m.event, m.medal, m.points, m.country AS host, e.name, e.country, e.coach_id
  FROM clean m JOIN entries e ON m.id = e.id AND m.sport = e.sport AND m.year = e.year AND m.event = e.event)"""

_PAIRS = """pairs AS (SELECT sport, name, country, coach_id, medal, points, year FROM matched)"""

_WITH_COACHES = """with_coaches AS (
  SELECT p.country, p.coach_id, c.name AS coach_name, p.sport, p.medal, p.points, p.year
  FROM pairs p JOIN coach_rows c ON p.coach_id = c.id AND p.sport = c.sport)"""

_TOTALS = """CAST(sum(points) AS BIGINT) AS total_points,
         count(*) FILTER (WHERE medal = 'GOLD') AS gold_count,
         count(*) FILTER (WHERE medal = 'SILVER') AS silver_count,
         count(*) FILTER (WHERE medal = 'BRONZE') AS bronze_count"""

_ATHLETE_TOTALS = f"""athlete_sums AS (
  SELECT id, name, sport, {_TOTALS} FROM matched GROUP BY id, name, sport)"""

_COACH_TOTALS = f"""coach_sums AS (
  SELECT country, coach_id, coach_name, {_TOTALS} FROM with_coaches GROUP BY country, coach_id, coach_name)"""

_ORDER = ("total_points DESC NULLS LAST, gold_count DESC, silver_count DESC, bronze_count DESC, "
          "{name} ASC NULLS FIRST, {id} ASC NULLS FIRST")

_ATHLETE_RANKS = f"""athlete_ranks AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sport ORDER BY {_ORDER.format(name='name', id='id')}) AS INTEGER)
         AS rank
  FROM athlete_sums)"""

_COACH_RANKS = f"""coach_ranks AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
         ORDER BY {_ORDER.format(name='coach_name', id='coach_id')}) AS INTEGER) AS rank
  FROM coach_sums)"""

CLEAN_ATHLETE_ENTRIES = f"WITH {_ENTRIES} SELECT * FROM entries"
CLEAN_MEDALS = f"WITH {_MEDALS} SELECT * FROM clean"
MEDAL_POINTS_OR_ZERO = (f"WITH {_MEDALS} SELECT id, sport, event, year, country, medal, "
                        "CAST(coalesce(points, 0) AS INTEGER) AS points FROM clean")
CLEAN_COACHES = f"WITH {_COACHES} SELECT * FROM coach_rows"
JOIN_MEDALS_ATHLETES = f"WITH {_ENTRIES}, {_MEDALS}, {_MATCHED} SELECT * FROM matched"
JOIN_ENTRIES_FOR_COACHES = f"WITH {_ENTRIES}, {_MEDALS}, {_MATCHED}, {_PAIRS} SELECT * FROM pairs"
JOIN_COACHES = (f"WITH {_ENTRIES}, {_MEDALS}, {_COACHES}, {_MATCHED}, {_PAIRS}, {_WITH_COACHES} "
                "SELECT * FROM with_coaches")
UNMATCHED_MEDALS = f"""WITH {_ENTRIES}, {_MEDALS}
SELECT * FROM clean m WHERE NOT EXISTS (
  SELECT 1 FROM entries e WHERE m.id = e.id AND m.sport = e.sport AND m.year = e.year AND m.event = e.event)"""
UNMATCHED_COACH_ENTRIES = f"""WITH {_ENTRIES}, {_MEDALS}, {_COACHES}, {_MATCHED}, {_PAIRS}
SELECT * FROM pairs p WHERE NOT EXISTS (
  SELECT 1 FROM coach_rows c WHERE p.coach_id = c.id AND p.sport = c.sport)"""
ATHLETE_TOTALS = f"WITH {_ENTRIES}, {_MEDALS}, {_MATCHED}, {_ATHLETE_TOTALS} SELECT * FROM athlete_sums"
COACH_TOTALS = (f"WITH {_ENTRIES}, {_MEDALS}, {_COACHES}, {_MATCHED}, {_PAIRS}, {_WITH_COACHES}, "
                f"{_COACH_TOTALS} SELECT * FROM coach_sums")
ATHLETE_RANK = (f"WITH {_ENTRIES}, {_MEDALS}, {_MATCHED}, {_ATHLETE_TOTALS}, {_ATHLETE_RANKS} "
                "SELECT * FROM athlete_ranks")
COACH_RANK = (f"WITH {_ENTRIES}, {_MEDALS}, {_COACHES}, {_MATCHED}, {_PAIRS}, {_WITH_COACHES}, "
              f"{_COACH_TOTALS}, {_COACH_RANKS} SELECT * FROM coach_ranks")
TOP_ATHLETE_PER_SPORT = (f"WITH {_ENTRIES}, {_MEDALS}, {_MATCHED}, {_ATHLETE_TOTALS}, {_ATHLETE_RANKS} "
                         "SELECT sport, id, name, total_points, "
                         "CAST(row_number() OVER (ORDER BY sport) AS INTEGER) AS position "
                         "FROM athlete_ranks WHERE rank = 1")
TOP_COACHES_PER_COUNTRY = (f"WITH {_ENTRIES}, {_MEDALS}, {_COACHES}, {_MATCHED}, {_PAIRS}, {_WITH_COACHES}, "
                           f"{_COACH_TOTALS}, {_COACH_RANKS} "
                           "SELECT country, rank, coach_id, coach_name, total_points FROM coach_ranks "
                           "WHERE country IN ('CHINA', 'INDIA', 'USA') AND rank <= 5")
MEDAL_REPORT = (f"WITH {_ENTRIES}, {_MEDALS}, {_COACHES}, {_MATCHED}, {_PAIRS}, {_WITH_COACHES}, "
                f"{_ATHLETE_TOTALS}, {_ATHLETE_RANKS}, {_COACH_TOTALS}, {_COACH_RANKS} "
                """SELECT '(["' || coalesce((SELECT string_agg(name, '", "' ORDER BY sport) FROM athlete_ranks
                                   WHERE rank = 1 AND name IS NOT NULL), '')
          || '"], ["' || coalesce((SELECT string_agg(coach_name, '", "'
                                   ORDER BY list_position(['CHINA', 'INDIA', 'USA'], country), rank)
                                   FROM coach_ranks WHERE country IN ('CHINA', 'INDIA', 'USA') AND rank <= 5
                                   AND coach_name IS NOT NULL), '') || '"])' AS report""")
COACH_COUNTRY_SPREAD = (f"WITH {_ENTRIES}, {_MEDALS}, {_COACHES}, {_MATCHED}, {_PAIRS}, {_WITH_COACHES} "
                        """SELECT coach_id, coach_name, list_sort(list_distinct(list(country))) AS countries,
  CAST(count(DISTINCT country) AS INTEGER) AS n_countries, CAST(sum(points) AS BIGINT) AS total_points
FROM with_coaches GROUP BY coach_id, coach_name HAVING count(DISTINCT country) > 1""")


def _neat(col: str) -> str:
    return rf"regexp_replace({_u(col)}, '^[\t\n\x0B\f\r\p{{Zs}}]+|[\t\n\x0B\f\r\p{{Zs}}]+$', '', 'g')"


COUNTRY_MEDAL_TABLE = f"""WITH won AS (
  SELECT DISTINCT {_neat('id')} AS id, {_neat('sport')} AS sport, {_neat('event')} AS event, year, {_neat('medal')} AS medal
  FROM medals),
named AS (SELECT {_neat('id')} AS id, {_neat('sport')} AS sport, {_neat('event')} AS event, year,
                 {_neat('country')} AS country FROM athletes),
homes AS (SELECT DISTINCT id, sport, event, year, CASE country WHEN 'U.S.A.' THEN 'USA' WHEN 'UNITED STATES' THEN 'USA'
            WHEN 'PR CHINA' THEN 'CHINA' WHEN 'BHARAT' THEN 'INDIA' ELSE country END AS country
          FROM named WHERE country <> ''),
totals AS (
  SELECT year, country, count(*) FILTER (WHERE medal = 'GOLD') AS golds, count(*) FILTER (WHERE medal = 'SILVER') AS silvers,
         count(*) FILTER (WHERE medal = 'BRONZE') AS bronzes, CAST(sum({_POINTS}) AS BIGINT) AS total_points
  FROM won JOIN homes USING (id, sport, event, year) WHERE {_POINTS} IS NOT NULL GROUP BY year, country)
SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_points DESC, golds DESC, silvers DESC, bronzes DESC,
                                  country) AS INTEGER) AS rank FROM totals"""

"""Medal job: best athlete per sport over three Games and the best coaches per country.

Data flow: the entry, medal and coach lists are upper-cased (every string column,
ids included, nothing trimmed), medals get their points, medals are matched to
entries on (id, sport, year, event), and the matched rows are totalled per
athlete and per (athlete country, coach).  Rankings order by points, then gold,
silver and bronze counts (all descending), then name ascending with nulls first,
then id, so every position is reproducible.

Joins are plain equi-joins: Catalyst broadcasts a side only when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges, and
adaptive execution splits the hot coach's partition when a sort-merge join skews.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline import rules, schemas
from scoreline.functions.scoring import medal_points, uppercase_strings
from scoreline.functions.text import trimmed
from scoreline.operators.ranking import position, rank_within, top_k
from scoreline.sources.tables import read_csv, read_csv_records, read_table

MATCH_KEYS = ["id", "sport", "year", "event"]
TOTAL_COLUMNS = ["total_points", "gold_count", "silver_count", "bronze_count"]


# -- prepared inputs ----------------------------------------------------------

def entries_of(athletes: DataFrame) -> DataFrame:
    return uppercase_strings(athletes)


def medals_of(medals: DataFrame, zero_for_unknown: bool = False) -> DataFrame:
    upper = uppercase_strings(medals)
    points = medal_points(F.col("year"), F.col("medal"))
    if zero_for_unknown:
        points = F.coalesce(points, F.lit(0))
    return upper.withColumn("points", points)


def coaches_of(coaches: DataFrame) -> DataFrame:
    return uppercase_strings(coaches)


def clean_athlete_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of all Games as one table with every string column upper-cased."""
    return entries_of(read_table(spark, data_dir, "athletes"))


def clean_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals with upper-cased strings and their points; null for unknown years or medals."""
    return medals_of(read_table(spark, data_dir, "medals"))


def medal_points_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """As clean_medals, but 0 points instead of null."""
    return medals_of(read_table(spark, data_dir, "medals"), zero_for_unknown=True)


def clean_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coach list with every string column upper-cased."""
    return coaches_of(read_table(spark, data_dir, "coaches"))


# -- joins --------------------------------------------------------------------

def match_medals(medals: DataFrame, entries: DataFrame) -> DataFrame:
    """Every (medal, entry) pair with equal id, sport, year and event (bag semantics)."""
    m = medals.select(*MATCH_KEYS, "medal", "points", F.col("country").alias("host"))
    e = entries.select(*MATCH_KEYS, "name", "country", "coach_id")
    return m.join(e, MATCH_KEYS, "inner")


def entry_medals(matched: DataFrame) -> DataFrame:
    """Matched pairs reduced to what the coach ranking needs; the athlete's country is kept."""
    return matched.select("sport", "name", "country", "coach_id", "medal", "points", "year")


def attach_coaches(pairs: DataFrame, coaches: DataFrame) -> DataFrame:
    """Pairs whose coach_id and sport both match a coach row."""
    c = coaches.select(F.col("id").alias("_coach"), F.col("sport").alias("_coach_sport"),
                       F.col("name").alias("coach_name"))
    joined = pairs.join(c, (F.col("coach_id") == F.col("_coach")) & (F.col("sport") == F.col("_coach_sport")))
    return joined.select("country", "coach_id", "coach_name", "sport", "medal", "points", "year")


def unmatched_pairs(pairs: DataFrame, coaches: DataFrame) -> DataFrame:
    c = coaches.select(F.col("id").alias("_coach"), F.col("sport").alias("_coach_sport"))
    return pairs.join(c, (F.col("coach_id") == F.col("_coach")) & (F.col("sport") == F.col("_coach_sport")),
                      "left_anti")


def _inputs(spark: SparkSession, data_dir: str):
    return (clean_medals(spark, data_dir), clean_athlete_entries(spark, data_dir))


def join_medals_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each medal paired with the entries it was won in."""
    medals, entries = _inputs(spark, data_dir)
    return match_medals(medals, entries).select(
        "id", "sport", "year", "event", "medal", "points", "host", "name", "country", "coach_id")


def join_entries_for_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal-entry pairs with the athlete's country, coach and points."""
    return entry_medals(match_medals(*_inputs(spark, data_dir)))


def join_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal-entry pairs with the coach attached when coach id and sport match."""
    return attach_coaches(join_entries_for_coaches(spark, data_dir), clean_coaches(spark, data_dir))


def unmatched_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals no entry matches on id, sport, year and event; they count for nobody."""
    medals, entries = _inputs(spark, data_dir)
    return medals.join(entries.select(*MATCH_KEYS), MATCH_KEYS, "left_anti").select(medals.columns)


def unmatched_coach_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal-entry pairs that no coach row matches on coach id and sport."""
    return unmatched_pairs(join_entries_for_coaches(spark, data_dir), clean_coaches(spark, data_dir))


# -- totals and rankings ------------------------------------------------------

def medal_totals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Points (null when every point is null) and gold / silver / bronze counts per key."""
    return rows.groupBy(*keys).agg(
        F.sum("points").cast("bigint").alias("total_points"),
        *[F.count_if(F.col("medal") == m).alias(f"{m.lower()}_count") for m in rules.MEDALS],
    )


def totals_per_coach(pairs: DataFrame, coaches: DataFrame) -> DataFrame:
    """Points and medal counts per (athlete country, coach_id, coach name).

    Medals are summed up per country, coach id and sport before the coaches are attached, so a coach
    with very many medals comes to the join as a few rows.  A repeated coach row counts each time.
    """
    names = ["total_points", *[f"{m.lower()}_count" for m in rules.MEDALS]]
    summed = medal_totals(pairs, ["country", "coach_id", "sport"])
    c = coaches.select(F.col("id").alias("coach_id"), "sport", F.col("name").alias("coach_name"))
    return summed.join(c, ["coach_id", "sport"]).groupBy("country", "coach_id", "coach_name").agg(
        *[F.sum(name).alias(name) for name in names])


def ranking_order(name_col: str, id_col: str) -> list[Column]:
    return [
        F.col("total_points").desc_nulls_last(),
        F.col("gold_count").desc(),
        F.col("silver_count").desc(),
        F.col("bronze_count").desc(),
        F.col(name_col).asc_nulls_first(),
        F.col(id_col).asc_nulls_first(),
    ]


def athlete_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and medal counts per (id, name, sport) across all Games."""
    medals, entries = _inputs(spark, data_dir)
    return medal_totals(match_medals(medals, entries), ["id", "name", "sport"])


def coach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and medal counts per (athlete country, coach_id, coach name)."""
    return totals_per_coach(join_entries_for_coaches(spark, data_dir), clean_coaches(spark, data_dir))


def athlete_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every athlete total with its rank inside its sport."""
    return rank_within(athlete_totals(spark, data_dir), ["sport"], ranking_order("name", "id"))


def coach_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coach total with its rank inside its athlete country."""
    return rank_within(coach_totals(spark, data_dir), ["country"], ranking_order("coach_name", "coach_id"))


def best_athletes(totals: DataFrame) -> DataFrame:
    best = top_k(totals, ["sport"], ranking_order("name", "id"), 1)
    return position(best.select("sport", "id", "name", "total_points"), [F.col("sport").asc()])


def best_coaches(totals: DataFrame, countries: Sequence[str], k: int) -> DataFrame:
    chosen = totals.filter(F.col("country").isin(list(countries)))
    return top_k(chosen, ["country"], ranking_order("coach_name", "coach_id"), k).select(
        "country", "rank", "coach_id", "coach_name", "total_points")


def top_athlete_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best athlete of every sport with a matched medal, numbered by sport."""
    return best_athletes(athlete_totals(spark, data_dir))


def top_coaches_per_country(spark: SparkSession, data_dir: str,
                            countries: Sequence[str] = rules.REPORT_COUNTRIES,
                            k: int = rules.TOP_COACHES) -> DataFrame:
    """Up to k best coaches of each listed country (matched exactly, after upper-casing)."""
    return best_coaches(coach_totals(spark, data_dir), countries, k)


# -- report -------------------------------------------------------------------

def render_report(athletes: DataFrame, coaches: DataFrame, countries: Sequence[str]) -> DataFrame:
    """One row: ``(["A", "B"], ["C"])`` from the ordered athlete and coach names.

    Null names are skipped, an empty list renders as ``[""]`` and names are not
    escaped.  Both lists are gathered by one global aggregate; they hold one name
    per sport and at most k per listed country.
    """
    country_order = F.array_position(F.array(*[F.lit(c) for c in countries]), F.col("country"))
    names = athletes.select(F.lit(0).alias("part"), F.col("position").cast("long").alias("k1"),
                            F.lit(0).cast("long").alias("k2"), "name").unionByName(
        coaches.select(F.lit(1).alias("part"), country_order.alias("k1"),
                       F.col("rank").cast("long").alias("k2"), F.col("coach_name").alias("name")))
    names = names.filter(F.col("name").isNotNull())

    def joined(part: int) -> Column:
        picked = F.array_sort(F.collect_list(F.when(F.col("part") == part, F.struct("k1", "k2", "name"))))
        return F.array_join(F.transform(picked, lambda s: s["name"]), '", "')

    return names.agg(
        F.format_string('(["%s"], ["%s"])', joined(0), joined(1)).alias("report"))


def medal_report_of(athletes: DataFrame, medals: DataFrame, coaches: DataFrame,
                    countries: Sequence[str] = rules.REPORT_COUNTRIES, k: int = rules.TOP_COACHES) -> DataFrame:
    entries = entries_of(athletes)
    medal_rows = medals_of(medals)
    matched = match_medals(medal_rows, entries)
    best = best_athletes(medal_totals(matched, ["id", "name", "sport"]))
    upper_countries = [c.upper() for c in countries]
    top = best_coaches(totals_per_coach(entry_medals(matched), coaches_of(coaches)), upper_countries, k)
    return render_report(best, top, upper_countries)


def run_medal_job(spark: SparkSession, athletes_path: str, medals_path: str, coaches_path: str,
                  output_path: str, countries: Sequence[str] = rules.REPORT_COUNTRIES,
                  k: int = rules.TOP_COACHES) -> DataFrame:
    """The whole medal job: read the three lists, rank, and write the report line.

    The report is written as one newline-terminated text file in the folder
    ``output_path``, which must not exist yet.
    """
    from scoreline import schemas
    athletes = spark.read.schema(schemas.ATHLETES).parquet(athletes_path)
    medals = spark.read.schema(schemas.MEDALS).parquet(medals_path)
    coaches = spark.read.schema(schemas.COACHES).parquet(coaches_path)
    report = medal_report_of(athletes, medals, coaches, countries, k)
    report.coalesce(1).write.text(output_path)
    return spark.read.text(output_path).select(F.col("value").alias("report"))


def medal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The medal job over ``data_dir``, writing its report under the shared work folder."""
    from scoreline.session import work_dir
    from scoreline.sources.tables import table_path
    return run_medal_job(spark, table_path(data_dir, "athletes"), table_path(data_dir, "medals"),
                         table_path(data_dir, "coaches"), f"{work_dir(spark, 'medal_report')}/report")


def coach_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coaches whose medals count under more than one athlete country.

    The coach ranking groups by the athlete's country, so such a coach appears in
    several country rankings; this lists those countries and the coach's points.
    Null countries are not counted as a country.
    """
    rows = join_coaches(spark, data_dir)
    spread_rows = rows.groupBy("coach_id", "coach_name").agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.sum("points").cast("bigint").alias("total_points"))
    return (spread_rows.withColumn("n_countries", F.size("countries"))
            .filter(F.col("n_countries") > 1)
            .select("coach_id", "coach_name", "countries", "n_countries", "total_points"))


# -- yearly inputs ----------------------------------------------------------------

def tag_year(entries: DataFrame, year: int) -> DataFrame:
    """One Games' entry list with its year added as a column."""
    return entries.withColumn("year", F.lit(year).cast("int"))


def union_years(yearly: Mapping[int, DataFrame]) -> DataFrame:
    """The entry lists of several Games as one table; columns that a list lacks are null in its rows."""
    frames = [tag_year(df, year) for year, df in sorted(yearly.items())]
    combined = frames[0]
    for df in frames[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def run_file_intake(spark: SparkSession, athlete_csvs: Mapping[int, str], output_path: str) -> DataFrame:
    """Reads one entry list per Games year, whose columns may differ, and sets damaged records aside.

    Writes ``damaged=false/``, the sound records of all years, and ``damaged=true/``, the others with
    their year and reason, in one go.  Returns both: ``year, reason, record`` and an entry's columns.
    """
    known = schemas.ATHLETES_YEARLY_CSV
    rows = union_years({year: read_csv_records(spark, path, known) for year, path in athlete_csvs.items()})
    missing = {f.name: F.lit(None).cast(f.dataType) for f in known.fields if f.name not in rows.columns}
    rows = rows.withColumns(missing).select("year", "reason", "record", *known.fieldNames())
    rows.withColumn("damaged", F.col("reason").isNotNull()).write.partitionBy("damaged").parquet(output_path)
    return spark.read.schema(rows.schema).parquet(output_path).select(rows.columns)


def run_medal_job_from_csv(spark: SparkSession, athlete_csvs: Mapping[int, str], coaches_csv: str,
                           medals_csv: str, output_path: str,
                           countries: Sequence[str] = rules.REPORT_COUNTRIES,
                           k: int = rules.TOP_COACHES) -> DataFrame:
    """The medal job over CSV files with headers: one entry list per Games year, the coach
    list and the medal list.  Columns are taken by position with explicit types."""
    athletes = union_years({y: read_csv(spark, p, schemas.ATHLETES_YEARLY_CSV) for y, p in athlete_csvs.items()})
    report = medal_report_of(athletes, read_csv(spark, medals_csv, schemas.MEDALS),
                             read_csv(spark, coaches_csv, schemas.COACHES), countries, k)
    report.coalesce(1).write.text(output_path)
    return spark.read.text(output_path).select(F.col("value").alias("report"))


#: Other names of countries, upper-cased.
COUNTRY_ALIASES = {"U.S.A.": "USA", "UNITED STATES": "USA", "PR CHINA": "CHINA", "BHARAT": "INDIA"}


def country_medal_table(spark: SparkSession, data_dir: str,
                        aliases: Mapping[str, str] = MappingProxyType(COUNTRY_ALIASES)) -> DataFrame:
    """Medals and points of every athlete country at each of the Games, best country first.

    Texts are compared upper-cased and without outer white space.  A medal counts once for each
    country of the entries that it was won in, however often its row is repeated.
    """
    neat = lambda name: trimmed(F.col(name)).alias(name)
    keys = [neat("id"), neat("sport"), neat("event"), "year"]
    medals, entries = _inputs(spark, data_dir)
    won = medals.select(*keys, neat("medal")).distinct()
    won = won.withColumn("points", medal_points(F.col("year"), F.col("medal"))).filter("points is not null")
    country = trimmed(F.col("country"))
    for other, name in aliases.items():
        country = F.when(trimmed(F.col("country")) == other, F.lit(name)).otherwise(country)
    homes = entries.select(*keys, country.alias("country")).filter("country <> ''").distinct()
    count = lambda medal: F.count_if(F.col("medal") == medal)
    table = won.join(homes, ["id", "sport", "event", "year"]).groupBy("year", "country").agg(
        count("GOLD").alias("golds"), count("SILVER").alias("silvers"), count("BRONZE").alias("bronzes"),
        F.sum("points").alias("total_points"))
    best = [F.desc(c) for c in ("total_points", "golds", "silvers", "bronzes")]
    return table.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(*best, "country")))

"""Medal job: independent SQL on the shipped tables, and a hand-worked case."""

from __future__ import annotations

import datetime as dt

import pytest

from scoreline.plans import medals, medals_sql
from tests.helpers import assert_same_as_sql, write_tables

QUERIES = {
    "clean_athlete_entries": medals_sql.CLEAN_ATHLETE_ENTRIES,
    "clean_medals": medals_sql.CLEAN_MEDALS,
    "medal_points_or_zero": medals_sql.MEDAL_POINTS_OR_ZERO,
    "clean_coaches": medals_sql.CLEAN_COACHES,
    "join_medals_athletes": medals_sql.JOIN_MEDALS_ATHLETES,
    "join_entries_for_coaches": medals_sql.JOIN_ENTRIES_FOR_COACHES,
    "join_coaches": medals_sql.JOIN_COACHES,
    "unmatched_medals": medals_sql.UNMATCHED_MEDALS,
    "unmatched_coach_entries": medals_sql.UNMATCHED_COACH_ENTRIES,
    "athlete_totals": medals_sql.ATHLETE_TOTALS,
    "coach_totals": medals_sql.COACH_TOTALS,
    "athlete_rank": medals_sql.ATHLETE_RANK,
    "coach_rank": medals_sql.COACH_RANK,
    "top_athlete_per_sport": medals_sql.TOP_ATHLETE_PER_SPORT,
    "top_coaches_per_country": medals_sql.TOP_COACHES_PER_COUNTRY,
    "medal_report": medals_sql.MEDAL_REPORT,
    "coach_country_spread": medals_sql.COACH_COUNTRY_SPREAD,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_independent_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_as_sql(getattr(medals, name)(spark, data_dir), data_dir, QUERIES[name])


def _athlete(i, name, sport, country, event, coach, year):
    return (i, name, dt.date(2000, 1, 1), 1.8, 70, sport, country, 10, 1, 9.5, event, coach, year)


def _coach(i, name, sport):
    return (i, name, sport, 40, 10, "x", None, None)


@pytest.fixture()
def hand_case(spark, scratch):
    # Made-up entries, medals and coaches for the test.
    return write_tables(
        spark, scratch,
        athletes=[
            _athlete("a1", "Ann", "judo", "china", "light", "c1", 2012),
            _athlete("a2", "Bea", "Judo", "ChInA", "light", "c2", 2016),
            _athlete("a2", "Bea", "judo", "China", "light", "c2", 2020),
            _athlete("a3", "Cy", "rowing", "USA", "single", "c1", 2020),
            _athlete("a4", "Di", "rowing", "India", "single", "c3", 2016),
            _athlete("a5", "Ed", "rowing", "Japan", "pair", "c3", 2016),
        ],
        medals=[
            ("a1", "judo", "light", 2012, "UK", "gold"),
            ("a2", "judo", "light", 2016, "Brazil", "silver"),
            ("a2", "judo", "light", 2020, "Japan", "silver"),
            ("a3", "rowing", "single", 2020, "Japan", "bronze"),
            ("a4", "rowing", "single", 2016, "Brazil", "gold"),
            ("a5", "rowing", "pair", 2016, "Brazil", "gold"),
            ("a9", "judo", "light", 2012, "UK", "bronze"),
        ],
        coaches=[_coach("c1", "Kim", "judo"), _coach("c2", "Lee", "judo"), _coach("c3", "Max", "rowing")],
    )


def test_hand_worked_report(spark, hand_case):
    # Ann and Bea tie on 20 points and Ann wins on golds; Di and Ed tie on 12 and
    # Di wins on name; a9 has no entry; c1 does not coach rowing, so USA is empty.
    [row] = medals.medal_report(spark, hand_case).collect()
    assert row.report == '(["ANN", "DI"], ["KIM", "LEE", "MAX"])'


def test_hand_worked_ranks(spark, hand_case):
    ranks = {(r.sport, r.name): r.rank for r in medals.athlete_rank(spark, hand_case).collect()}
    assert ranks == {("JUDO", "ANN"): 1, ("JUDO", "BEA"): 2, ("ROWING", "DI"): 1, ("ROWING", "ED"): 2,
                     ("ROWING", "CY"): 3}
    assert [r.id for r in medals.unmatched_medals(spark, hand_case).collect()] == ["A9"]


def test_empty_report(spark, scratch):
    folder = write_tables(spark, scratch, athletes=[], medals=[], coaches=[])
    [row] = medals.medal_report(spark, folder).collect()
    assert row.report == '([""], [""])'


def test_report_file_is_one_newline_terminated_line(spark, hand_case, scratch):
    out = f"{scratch}/report"
    medals.run_medal_job(spark, f"{hand_case}/athletes.parquet", f"{hand_case}/medals.parquet",
                         f"{hand_case}/coaches.parquet", out, countries=["india"], k=1)
    import glob
    [part] = glob.glob(f"{out}/part-*")
    with open(part, encoding="utf-8") as f:
        assert f.read() == '(["ANN", "DI"], ["MAX"])\n'


def test_medal_job_from_yearly_csv_files(spark, scratch):
    # Made-up entry lists in the per-Games CSV layout (header, no year column).
    header = "id,name,dob,height(m),weight(kg),sport,country,num_followers,num_articles,personal_best,event,coach_id\n"
    files = {
        2012: header + "a1,Ann,2000-01-01,1.8,70,judo,china,10,1,9.5,light,c1\n",
        2016: header + "a2,Bea,2000-01-01,1.7,60,Judo,ChInA,10,1,9.5,light,c2\n"
                       "a4,Di,2000-01-01,1.7,60,rowing,India,10,1,9.5,single,c3\n"
                       "a5,Ed,2000-01-01,1.7,60,rowing,Japan,10,1,9.5,pair,c3\n",
        2020: header + "a2,Bea,2000-01-01,1.7,60,judo,China,10,1,9.5,light,c2\n"
                       "a3,Cy,2000-01-01,1.9,80,rowing,USA,10,1,9.5,single,c1\n",
    }
    paths = {}
    for year, text in files.items():
        paths[year] = f"{scratch}/athletes_{year}.csv"
        with open(paths[year], "w", encoding="utf-8") as f:
            f.write(text)
    with open(f"{scratch}/medals.csv", "w", encoding="utf-8") as f:
        f.write("id,sport,event,year,country,medal\n"
                "a1,judo,light,2012,UK,gold\na2,judo,light,2016,Brazil,silver\na2,judo,light,2020,Japan,silver\n"
                "a3,rowing,single,2020,Japan,bronze\na4,rowing,single,2016,Brazil,gold\n"
                "a5,rowing,pair,2016,Brazil,gold\na9,judo,light,2012,UK,bronze\n")
    with open(f"{scratch}/coaches.csv", "w", encoding="utf-8") as f:
        f.write("id,name,sport,age,years_of_experience,country,contract_id,certification_committee\n"
                "c1,Kim,judo,40,10,x,,\nc2,Lee,judo,40,10,x,,\nc3,Max,rowing,40,10,x,,\n")
    [row] = medals.run_medal_job_from_csv(spark, paths, f"{scratch}/coaches.csv", f"{scratch}/medals.csv",
                                          f"{scratch}/report").collect()
    assert row.report == '(["ANN", "DI"], ["KIM", "LEE", "MAX"])'
    years = medals.union_years({2012: spark.range(2), 2016: spark.range(1)})
    assert sorted(r.year for r in years.collect()) == [2012, 2012, 2016]


def test_coach_totals_sum_before_the_coaches_are_joined(spark, data_root):
    plan = medals.coach_totals(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString().split("\n")
    joins = [i for i, line in enumerate(plan) if "Join Inner" in line]
    sums = [i for i, line in enumerate(plan) if "Aggregate" in line]
    assert len(sums) == 2 and sums[0] < joins[0] < sums[1] < joins[1]


def test_unmatched_medals_keep_the_columns_of_medals(spark, data_root):
    folder = f"{data_root}/odd"
    assert medals.unmatched_medals(spark, folder).columns == medals.clean_medals(spark, folder).columns

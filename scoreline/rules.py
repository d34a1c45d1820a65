"""Scoring constants of the three workloads, kept in one place as plain values."""

# Medal points per Games year: gold, silver, bronze.
MEDAL_POINTS = {
    2012: {"GOLD": 20, "SILVER": 15, "BRONZE": 10},
    2016: {"GOLD": 12, "SILVER": 8, "BRONZE": 6},
    2020: {"GOLD": 15, "SILVER": 12, "BRONZE": 7},
}
MEDALS = ("GOLD", "SILVER", "BRONZE")

# Coach report defaults: countries in report order, and coaches kept per country.
REPORT_COUNTRIES = ("CHINA", "INDIA", "USA")
TOP_COACHES = 5

# Competition points: status and difficulty weights (anything else weighs 0),
# the speed numerator and the per-unit time penalty.
POINTS_STATUS = {"Passed": 100, "TLE": 20}
POINTS_DIFFICULTY = {"Hard": 3, "Medium": 2, "Easy": 1}
SPEED_NUMERATOR = 10000.0
TIME_PENALTY = 0.25

# Rating change: status and difficulty weights, the K factor and the start rating.
RATING_STATUS = {"Passed": 1.0, "TLE": 0.2, "Failed": -0.3}
RATING_DIFFICULTY = {"Hard": 1.0, "Medium": 0.7, "Easy": 0.3}
K_FACTOR = 32.0
START_RATING = 1200
RATING_DECIMALS = 6

# Record kinds of the coding log, and the default topic for each.
CODING_KINDS = ("problem", "competition", "solution")
CODING_TOPICS = {"problem": "problem", "competition": "competition", "solution": "solution"}

# Social fan-out topics: comments, likes and every event.
SOCIAL_TOPICS = {"comment": "comments", "like": "likes", "all": "all"}
STOP_MESSAGE = "stop"

# The in-band line that closes a collection window.
END_MARKER = "EOF"

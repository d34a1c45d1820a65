"""scoreline: PySpark jobs that score, rank and route competition data.

Three workloads are covered:

* medals: rank athletes and coaches from the entry, medal and coach lists of
  several Games;
* coding platform: route a submission log to topics and derive language,
  category, leaderboard, rating and contributor statistics from it;
* social feed: reshape comment, like and share lines into JSON messages and
  fan them out to topics.

Every job is a chain of DataFrame transformations built from Spark's own
functions, so Catalyst plans it and the work runs on the executors.  Batch
queries live in :mod:`scoreline.plans`, their streaming forms in
:mod:`scoreline.streaming`.
"""

__all__ = ["plans", "streaming"]

"""Which seasons belong to the same league.

Exports don't say so, but a league keeps most of its competitors from one
season to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.operators.grid import axis_pairs
from voteleague.operators.ranking import top_rows
from voteleague.session import checkpoint_root
from voteleague.sources.league import League

LEAST_OVERLAP = 0.1


def previous_seasons(lg: League, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """(season, previous_season, overlap) for every season with rounds.

    The overlap of two seasons is the number of competitors on both rosters
    divided by the number on either. The previous season started earlier and
    has the highest overlap, of at least ``least_overlap``; ties go to the later
    start, then to the smaller season number. It is NULL where there is none.
    """
    checkpoint_root(lg.rounds.sparkSession)
    starts = lg.rounds.where("season is not null").groupBy("season").agg(F.min("created").alias("start"))
    members = lg.competitors.select("competitor_id", "season").distinct().join(starts, "season").checkpoint()
    sizes = members.groupBy("season").agg(F.count(F.lit(1)).alias("size"))
    later = members.select("competitor_id", "season", "start")
    earlier = members.select("competitor_id", F.col("season").alias("previous_season"),
                             F.col("start").alias("earlier_start"))
    shared = (axis_pairs(later, earlier, on=("competitor_id",)).where("earlier_start < start")
              .groupBy("season", "previous_season", "earlier_start").agg(F.count(F.lit(1)).alias("shared")))
    either = F.col("size") + F.col("earlier_size") - F.col("shared")
    rated = (shared.join(sizes, "season")
             .join(sizes.select(F.col("season").alias("previous_season"), F.col("size").alias("earlier_size")),
                   "previous_season")
             .withColumn("overlap", F.col("shared") / either).where(F.col("overlap") >= least_overlap))
    best = top_rows(rated, ["season"], [F.desc("overlap"), F.desc("earlier_start"), F.asc("previous_season")], 1)
    return starts.select("season").join(best.select("season", "previous_season", "overlap"), "season", "left")


def season_leagues(lg: League, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Each season with its previous season, its league and its number there.

    A league is named by its first season, the one reached by following the
    previous seasons. Every round of the search doubles how far each season
    sees, so a league of many seasons takes few rounds.
    """
    links = previous_seasons(lg, least_overlap).checkpoint()
    seen = links.select("season", F.coalesce("previous_season", "season").alias("league"),
                        F.col("previous_season").isNotNull().cast("int").alias("steps"))
    while True:
        ahead = seen.select(F.col("season").alias("league"), F.col("league").alias("further"),
                            F.col("steps").alias("more"))
        seen = (seen.join(ahead, "league")
                .select("season", F.col("further").alias("league"), (F.col("steps") + F.col("more")).alias("steps"),
                        "more").checkpoint())
        if seen.where("more > 0").isEmpty():
            break
        seen = seen.drop("more")
    return links.join(seen, "season").select("season", "previous_season", "overlap", "league",
                                             (F.col("steps") + 1).alias("number"))


SEASON_LEAGUES_SQL = f"""
WITH RECURSIVE starts AS (SELECT season, min(created) AS start FROM rounds WHERE season IS NOT NULL GROUP BY season),
members AS (SELECT DISTINCT competitor_id, season FROM competitors WHERE season IN (SELECT season FROM starts)),
sizes AS (SELECT season, count(*) AS n FROM members GROUP BY season),
shared AS (
  SELECT x.season, y.season AS previous_season, count(*) AS both
  FROM members x JOIN members y USING (competitor_id) GROUP BY ALL),
rated AS (
  SELECT s.season, s.previous_season, s.both / (a.n + b.n - s.both) AS overlap, earlier.start
  FROM shared s JOIN sizes a ON a.season = s.season JOIN sizes b ON b.season = s.previous_season
  JOIN starts own ON own.season = s.season JOIN starts earlier ON earlier.season = s.previous_season
  WHERE earlier.start < own.start),
links AS (
  SELECT season, previous_season, overlap FROM rated WHERE overlap >= {LEAST_OVERLAP}
  QUALIFY row_number() OVER (PARTITION BY season ORDER BY overlap DESC, start DESC, previous_season) = 1),
chains AS (
  SELECT season, season AS league, 1 AS number FROM starts WHERE season NOT IN (SELECT season FROM links)
  UNION ALL
  SELECT l.season, c.league, c.number + 1 FROM links l JOIN chains c ON c.season = l.previous_season)
SELECT c.season, l.previous_season, l.overlap, c.league, c.number FROM chains c LEFT JOIN links l USING (season)
"""

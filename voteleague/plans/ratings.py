"""Competitors of all leagues on one scale.

A song's points depend on who submitted it and on how many points its round had
to give. Both are estimated together, so people who never met compare through
the rounds and people that connect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.operators.votes import BY_ROUND, vote_totals
from voteleague.session import checkpoint_root, written_once
from voteleague.sources.league import League

ROUND = ["season", "round_id"]


def competitor_ratings(lg: League, pull: float = 10.0, accuracy: float = 1e-9) -> DataFrame:
    """Per submitter: ``rating``, number of ``entries`` and of ``seasons``.

    An entry's points are explained as its round's level plus its submitter's
    strength, by least squares; ``pull`` times the squared strengths is added,
    which draws people with few entries to the average. ``rating`` is the
    strength plus the mean points of all entries.

    Levels are averages given the strengths, which leaves one equation per
    submitter. Conjugate gradients solve them, each step two joins and two sums
    over the entries. The rows of the equations each sum to ``pull``, so no rating
    is further off than the largest remainder divided by it: the search stops
    when that is below ``accuracy``.
    """
    if pull <= 0:
        raise ValueError(f"pull must be positive, not {pull}")
    checkpoint_root(lg.votes.sparkSession)
    cells = (lg.submissions.select(*BY_ROUND, "submitter_id").distinct()
             .join(vote_totals(lg.votes, BY_ROUND).select(*BY_ROUND, "points"), list(BY_ROUND), "left")
             .groupBy(*ROUND, "submitter_id")
             .agg(F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum("points"), F.lit(0)).alias("points")))
    cells = written_once(cells, "entries")
    # Every step shuffles the entries, so they carry numbers instead of long ids.
    rounds = cells.groupBy(*ROUND).agg(F.sum("entries").alias("size"),
                                       (F.sum("points") / F.sum("entries")).alias("mean"))
    rounds = written_once(rounds.withColumn("round", F.monotonically_increasing_id()), "rated-rounds")
    people = cells.groupBy("submitter_id").agg(F.count_distinct("season").alias("seasons"))
    people = written_once(people.withColumn("person", F.monotonically_increasing_id()), "rated-people")
    surplus = F.col("points") - F.col("entries") * F.col("mean")
    cells = (cells.join(rounds, ROUND).join(people, "submitter_id")
             .select("round", "person", "entries", "points", "size", surplus.alias("surplus")).checkpoint())
    mean = cells.agg(F.sum("points") / F.sum("entries")).first()[0]

    weight = F.col("entries") + F.lit(float(pull))
    sums = cells.groupBy("person").agg(
        F.sum("entries").alias("entries"), F.lit(0.0).alias("strength"), F.sum("surplus").alias("left"))
    people = people.join(sums, "person").withColumn("way", F.col("left") / weight).checkpoint()

    def remainder(df: DataFrame) -> tuple[float, float]:
        row = df.agg(F.sum(F.col("left") * F.col("left") / weight), F.max(F.abs("left"))).first()
        return row[0] or 0.0, row[1] or 0.0

    size, worst = remainder(people)
    while worst > accuracy * pull:
        people = _with_change(people, cells, pull).checkpoint()
        step = size / people.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        people = people.withColumns({"strength": F.col("strength") + step * F.col("way"),
                                     "left": F.col("left") - step * F.col("change")})
        before, (size, worst) = size, remainder(people)
        people = people.withColumn("way", F.col("left") / weight + size / before * F.col("way")).drop("change")
    return people.select("submitter_id", (F.col("strength") + F.lit(mean)).alias("rating"), "entries", "seasons")


def _with_change(people: DataFrame, cells: DataFrame, pull: float) -> DataFrame:
    """Add how much each equation's left side changes when strengths move by ``way``."""
    levels = (cells.join(people.select("person", "way"), "person").groupBy("round")
              .agg((F.sum(F.col("entries") * F.col("way")) / F.max("size")).alias("level")))
    moved = (cells.select("round", "person", F.col("entries").alias("n")).join(levels, "round")
             .groupBy("person").agg(F.sum(F.col("n") * F.col("level")).alias("levels")))
    change = (F.col("entries") + F.lit(float(pull))) * F.col("way") - F.col("levels")
    return people.join(moved, "person").withColumn("change", change).drop("levels")

"""Data-quality passes over export tables: exact repeats and broken references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.operators.votes import BY_ROUND
from voteleague.sources.league import League


def repeat_counts(df: DataFrame) -> DataFrame:
    """Each distinct row once, with ``_copies``: how often it occurs (NULL equals NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Every distinct row exactly once; rows differing in any column are all kept."""
    return df.dropDuplicates()


def dedupe_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: ``rows_in``, ``rows_out`` (distinct rows) and ``dropped``."""
    parts = []
    for name, df in tables.items():
        counted = repeat_counts(df).agg(F.sum("_copies").alias("rows_in"),
                                        F.count(F.lit(1)).alias("rows_out"))
        parts.append(counted.select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
            F.col("rows_out").cast("bigint"),
            (F.coalesce("rows_in", F.lit(0)) - F.col("rows_out")).cast("bigint").alias("dropped")))
    return reduce(DataFrame.unionByName, parts)


def _flag(df: DataFrame, keys: list[str], ref: DataFrame, ref_keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: true when no row of ``ref`` has the same key values."""
    present = (ref.select(*[F.col(r).alias(k) for k, r in zip(keys, ref_keys)]).distinct()
               .withColumn(f"_{flag}", F.lit(True)))
    joined = df.join(present, keys, "left")
    return joined.withColumn(flag, F.col(f"_{flag}").isNull()).drop(f"_{flag}")


def flag_rows(lg: League) -> dict[str, DataFrame]:
    """Distinct rows of every export table with ``_copies`` and a ``reasons`` array.

    Reasons: submissions ``unknown_round`` and ``unknown_submitter``; votes
    ``unknown_round``, ``unknown_voter``, ``no_submission`` and
    ``null_points``. Extra copies of a repeated row are counted apart, as
    ``repeated_row``. Ids compare exactly and always within the season.
    """
    rounds = lg.rounds.select("season", "round_id")
    people = lg.competitors.select("season", "competitor_id")
    subs_keys = lg.submissions.select(*BY_ROUND)

    subs = repeat_counts(lg.submissions)
    subs = _flag(subs, ["season", "round_id"], rounds, ["season", "round_id"], "unknown_round")
    subs = _flag(subs, ["season", "submitter_id"], people, ["season", "competitor_id"],
                 "unknown_submitter")
    votes = repeat_counts(lg.votes)
    votes = _flag(votes, ["season", "round_id"], rounds, ["season", "round_id"], "unknown_round")
    votes = _flag(votes, ["season", "voter_id"], people, ["season", "competitor_id"],
                  "unknown_voter")
    votes = _flag(votes, list(BY_ROUND), subs_keys, list(BY_ROUND), "no_submission")
    votes = votes.withColumn("null_points", F.col("points").isNull())

    def reasons(df: DataFrame, flags: list[str]) -> DataFrame:
        arr = F.filter(F.array(*[F.when(F.col(f), F.lit(f)) for f in flags]),
                       lambda r: r.isNotNull()) if flags else F.array().cast("array<string>")
        return df.withColumn("reasons", arr).drop(*flags)

    return {
        "competitors": reasons(repeat_counts(lg.competitors), []),
        "rounds": reasons(repeat_counts(lg.rounds), []),
        "submissions": reasons(subs, ["unknown_round", "unknown_submitter"]),
        "votes": reasons(votes, ["unknown_round", "unknown_voter", "no_submission",
                                 "null_points"]),
    }


def quarantine_summary(flagged: dict[str, DataFrame]) -> DataFrame:
    """Per (table, reason), the number of offending rows; absent pairs have none."""
    parts = []
    for name, df in flagged.items():
        refs = (df.select(F.explode("reasons").alias("reason"), "_copies")
                .groupBy("reason").agg(F.sum("_copies").alias("rows")))
        repeats = (df.where(F.col("_copies") > 1)
                   .agg(F.sum(F.col("_copies") - 1).alias("rows"))
                   .select(F.lit("repeated_row").alias("reason"), "rows")
                   .where(F.col("rows").isNotNull()))
        parts.append(refs.unionByName(repeats).select(F.lit(name).alias("table_name"), "reason",
                                                      F.col("rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def clean_rows(flagged: DataFrame) -> DataFrame:
    """The rows with no broken reference or value, each distinct row once."""
    return flagged.where(F.size("reasons") == 0).drop("reasons", "_copies")


def offending_rows(flagged: DataFrame, table: str) -> DataFrame:
    """Rows with at least one reason, or repeated, as (table_name, reasons, copies, row json)."""
    data = [c for c in flagged.columns if c not in ("reasons", "_copies")]
    reasons = F.when(F.col("_copies") > 1, F.array_append("reasons", F.lit("repeated_row"))
                     ).otherwise(F.col("reasons")).alias("reasons")
    return (flagged.where((F.size("reasons") > 0) | (F.col("_copies") > 1))
            .select(F.lit(table).alias("table_name"), reasons,
                    F.col("_copies").alias("copies"), F.to_json(F.struct(*data)).alias("row")))


# DuckDB statements stating what each pass returns.
DEDUPE_EXPORT_ROWS_SQL = """
SELECT 'submissions' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions)) AS rows_out,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions)) AS dropped
FROM submissions
UNION ALL
SELECT 'votes', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM votes)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM votes))
FROM votes
"""

QUARANTINE_BAD_ROWS_SQL = """
WITH r AS (
  SELECT 'submissions' AS table_name, 'unknown_round' AS reason, count(*) AS rows
  FROM submissions s WHERE NOT EXISTS (
    SELECT 1 FROM rounds r WHERE r.season = s.season AND r.round_id = s.round_id)
  UNION ALL
  SELECT 'submissions', 'unknown_submitter', count(*) FROM submissions s WHERE NOT EXISTS (
    SELECT 1 FROM competitors c WHERE c.season = s.season AND c.competitor_id = s.submitter_id)
  UNION ALL
  SELECT 'votes', 'unknown_round', count(*) FROM votes v WHERE NOT EXISTS (
    SELECT 1 FROM rounds r WHERE r.season = v.season AND r.round_id = v.round_id)
  UNION ALL
  SELECT 'votes', 'unknown_voter', count(*) FROM votes v WHERE NOT EXISTS (
    SELECT 1 FROM competitors c WHERE c.season = v.season AND c.competitor_id = v.voter_id)
  UNION ALL
  SELECT 'votes', 'no_submission', count(*) FROM votes v WHERE NOT EXISTS (
    SELECT 1 FROM submissions s WHERE s.season = v.season AND s.round_id = v.round_id
      AND s.track_uri = v.track_uri)
  UNION ALL
  SELECT 'votes', 'null_points', count(*) FROM votes WHERE points IS NULL
  UNION ALL
  SELECT 'competitors', 'repeated_row',
         (SELECT count(*) FROM competitors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM competitors))
  UNION ALL
  SELECT 'rounds', 'repeated_row',
         (SELECT count(*) FROM rounds) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rounds))
  UNION ALL
  SELECT 'submissions', 'repeated_row',
         (SELECT count(*) FROM submissions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions))
  UNION ALL
  SELECT 'votes', 'repeated_row',
         (SELECT count(*) FROM votes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM votes)))
SELECT * FROM r WHERE rows > 0
"""

"""Comment word tables behind the word clouds.

Words are the maximal runs of ASCII letters and digits in a comment, so
``Don't`` gives ``Don`` and ``t`` and ``café`` gives ``caf``. Tokens stay one
row each: the corpus is never gathered into one string.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voteleague.functions import word_tokens
from voteleague.operators.ranking import top_rows
from voteleague.session import checkpoint_root
from voteleague.sources.league import League

MIN_COMMENT_CHARS = 3
DEFAULT_STOPWORDS = ("song",)
TOP_TERMS = 200
# Log-likelihood ratio above which an adjacent word pair is a collocation.
COLLOCATION_THRESHOLD = 30.0


def _words(comments: DataFrame) -> DataFrame:
    """(season, word) per occurrence in comments of at least three characters."""
    kept = comments.where(F.length("comment") >= MIN_COMMENT_CHARS)
    return kept.select("season", F.explode(word_tokens("comment")).alias("word"))


def comment_words(comments: DataFrame, exclude: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Occurrences of each word per season, case kept, excluded words dropped in any case."""
    dropped = [w.lower() for w in exclude]
    words = _words(comments)
    if dropped:
        words = words.where(~F.lower("word").isin(dropped))
    return words.groupBy("season", "word").agg(F.count(F.lit(1)).alias("cnt"))


def vote_comment_words(lg: League, exclude: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Word counts over all vote comments per season."""
    return comment_words(lg.votes.select("season", "comment"), exclude)


def submission_comment_words(lg: League,
                             exclude: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Word counts over all submission comments per season."""
    return comment_words(lg.submissions.select("season", "comment"), exclude)


def _folded_keys(counts: DataFrame) -> DataFrame:
    """Per lower-case key: its spelling, count and the key it merges into.

    Variants equal ignoring case share a key, spelled as the most frequent
    variant (ties: smallest text). A key ending in ``s`` but not ``ss`` whose
    form without the ``s`` is also a key merges into that singular key.
    Returns (season, key, term, cnt, into).
    """
    by_key = counts.groupBy("season", F.lower("word").alias("key")).agg(
        F.min_by("word", F.struct(-F.col("cnt"), F.col("word"))).alias("term"),
        F.sum("cnt").alias("cnt"))
    key = F.col("key")
    plural = key.endswith("s") & ~key.endswith("ss") & (F.length(key) > 1)
    target = F.when(plural, F.expr("substring(key, 1, length(key) - 1)"))
    singulars = by_key.select("season", F.col("key").alias("_target"), F.lit(True).alias("_has"))
    folded = (by_key.withColumn("_target", target)
              .join(singulars, ["season", "_target"], "left")
              .withColumn("into", F.when(F.col("_has"), F.col("_target")).otherwise(key)))
    return folded.select("season", "key", "term", "cnt", "into")


def _merged_terms(counts: DataFrame) -> DataFrame:
    """Case variants merged, then plurals folded into their singular: (season, key, term, cnt)."""
    folded = _folded_keys(counts)
    merged = folded.groupBy("season", F.col("into").alias("key")).agg(
        F.sum("cnt").alias("cnt"),
        F.max(F.when(F.col("into") == F.col("key"), F.col("term"))).alias("term"))
    return merged.select("season", "key", "term", "cnt")


def _clean_counts(comments: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    counts = comment_words(comments, stopwords)
    return counts.where(~F.col("word").rlike(r"^[0-9]+$"))


def term_weights(comments: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                 k: int = TOP_TERMS) -> DataFrame:
    """The weighted top-``k`` term table for a word cloud of the comments, per season.

    Stop words (any case) and all-digit tokens are dropped, case variants
    and plurals merged; ``weight`` is ``cnt`` over the season's top count.
    """
    merged = _merged_terms(_clean_counts(comments, stopwords))
    top = top_rows(merged, ["season"], [F.desc("cnt"), F.asc("term")], k)
    peak = Window.partitionBy("season")
    return top.select("season", "term", "cnt",
                      (F.col("cnt") / F.max("cnt").over(peak)).alias("weight"))


def comment_term_weights(lg: League, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                         k: int = TOP_TERMS) -> DataFrame:
    """Weighted top-``k`` terms of the vote comments per season."""
    return term_weights(lg.votes.select("season", "comment"), stopwords, k)


def submission_term_weights(lg: League, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                            k: int = TOP_TERMS) -> DataFrame:
    """Weighted top-``k`` terms of the submission comments per season."""
    return term_weights(lg.submissions.select("season", "comment"), stopwords, k)


def _likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the sum of observed * ln(observed / expected) over a pair's two-by-two table.

    The table splits ``total`` words by whether they are the pair's first word
    and whether its second one follows; an empty cell adds nothing.
    """
    cells = [(both, first, second),
             (first - both, first, total - second),
             (second - both, total - first, second),
             (total - first - second + both, total - first, total - second)]
    return F.lit(2.0) * sum(
        F.when((seen > 0) & (row > 0) & (column > 0), seen * F.log(seen * total / (row * column)))
        .otherwise(0.0) for seen, row, column in cells)


def collocation_terms(comments: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                      k: int = TOP_TERMS,
                      threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Word-cloud terms including adjacent word pairs that pass a likelihood test.

    Pairs are adjacent tokens of one comment, neither a stop word; they never
    span two comments. A pair whose Dunning log-likelihood ratio (against
    its two words occurring independently) exceeds ``threshold`` becomes a
    term, and its count is taken off both words. Words whose count drops to
    zero or below vanish. Returns (season, term, cnt, weight, is_pair) for
    the top ``k`` terms of each season.
    """
    stops = [w.lower() for w in stopwords]
    kept = comments.where(F.length("comment") >= MIN_COMMENT_CHARS)
    tokens = kept.select("season", word_tokens("comment").alias("t"))
    tokens = tokens.select("season", F.filter("t", lambda w: ~w.rlike(r"^[0-9]+$")).alias("t"))
    pairs = tokens.select("season", F.explode(F.arrays_zip(
        F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))),
        F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))))).alias("p"))
    pairs = pairs.select("season", F.col("p")["0"].alias("w1"), F.col("p")["1"].alias("w2"))
    if stops:
        pairs = pairs.where(~F.lower("w1").isin(stops) & ~F.lower("w2").isin(stops))
    # The word and pair counts feed several branches below; they are written
    # once to the checkpoint folder so the comments are tokenized only twice.
    checkpoint_root(comments.sparkSession)
    pair_counts = (pairs.groupBy("season", F.concat_ws(" ", "w1", "w2").alias("word"))
                   .agg(F.count(F.lit(1)).alias("cnt"))).checkpoint()
    word_counts = _clean_counts(comments, stops).checkpoint()
    folded = _folded_keys(word_counts)
    words = _merged_terms(word_counts)
    n_words = word_counts.groupBy("season").agg(F.sum("cnt").alias("N"))
    pair_terms = _merged_terms(pair_counts)
    # Each word of a pair counts as the merged unigram its lower-case form folds into.
    into = folded.select("season", "key", "into")
    merged_count = words.select("season", F.col("key").alias("into"), F.col("cnt").alias("_c"))
    first = into.join(merged_count, ["season", "into"]).select(
        "season", F.col("key").alias("_w0"), F.col("into").alias("k1"), F.col("_c").alias("c1"))
    second = into.join(merged_count, ["season", "into"]).select(
        "season", F.col("key").alias("_w1"), F.col("into").alias("k2"), F.col("_c").alias("c2"))
    parts = (pair_terms.select("season", "term", F.col("cnt").alias("c12"),
                               F.split("key", " ").alias("_w"))
             .withColumn("_w0", F.col("_w")[0]).withColumn("_w1", F.col("_w")[1])
             .join(first, ["season", "_w0"]).join(second, ["season", "_w1"])
             .join(n_words, ["season"]))
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "N"))
    chosen = parts.where(_likelihood_ratio(c12, c1, c2, n) > F.lit(threshold))
    taken = (chosen.select("season", F.explode(F.array("k1", "k2")).alias("key"), "c12")
             .groupBy("season", "key").agg(F.sum("c12").alias("_taken")))
    singles = (words.join(taken, ["season", "key"], "left")
               .select("season", "term",
                       (F.col("cnt") - F.coalesce("_taken", F.lit(0))).alias("cnt"),
                       F.lit(False).alias("is_pair")))
    doubles = chosen.select("season", "term", F.col("c12").alias("cnt"), F.lit(True).alias("is_pair"))
    terms = singles.unionByName(doubles).where(F.col("cnt") > 0)
    top = top_rows(terms, ["season"], [F.desc("cnt"), F.asc("term")], k)
    peak = Window.partitionBy("season")
    return top.select("season", "term", "cnt",
                      (F.col("cnt") / F.max("cnt").over(peak)).alias("weight"), "is_pair")


def comment_collocations(lg: League, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                         k: int = TOP_TERMS) -> DataFrame:
    """Word-cloud terms of the vote comments per season, collocations included."""
    return collocation_terms(lg.votes.select("season", "comment"), stopwords, k)


# DuckDB statements stating what each report returns.
_WORDS_SQL = """
SELECT season, word, count(*) AS cnt FROM (
  SELECT season, unnest(regexp_extract_all(comment, '[A-Za-z0-9]+')) AS word
  FROM {table} WHERE length(comment) > 2)
WHERE lower(word) <> 'song'
GROUP BY ALL
"""
VOTE_COMMENT_WORDS_SQL = _WORDS_SQL.format(table="votes")
SUBMISSION_COMMENT_WORDS_SQL = _WORDS_SQL.format(table="submissions")

COMMENT_TERM_WEIGHTS_SQL = """
WITH words AS (
  SELECT season, word, count(*) AS cnt FROM (
    SELECT season, unnest(regexp_extract_all(comment, '[A-Za-z0-9]+')) AS word
    FROM votes WHERE length(comment) > 2)
  WHERE lower(word) <> 'song' AND NOT regexp_full_match(word, '[0-9]+')
  GROUP BY ALL),
keys AS (
  SELECT season, lower(word) AS key, arg_min(word, (-cnt, word)) AS term, sum(cnt) AS cnt
  FROM words GROUP BY ALL),
folded AS (
  SELECT k.*, CASE WHEN k.key LIKE '%s' AND k.key NOT LIKE '%ss' AND length(k.key) > 1
                    AND EXISTS (SELECT 1 FROM keys s WHERE s.season = k.season
                                AND s.key = left(k.key, length(k.key) - 1))
                   THEN left(k.key, length(k.key) - 1) ELSE k.key END AS into_key
  FROM keys k),
merged AS (
  SELECT season, into_key AS key, CAST(sum(cnt) AS BIGINT) AS cnt,
         max(term) FILTER (WHERE into_key = key) AS term
  FROM folded GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY cnt DESC, term) AS r FROM merged)
SELECT season, term, cnt, cnt / max(cnt) OVER (PARTITION BY season) AS weight
FROM ranked WHERE r <= 200
"""

SUBMISSION_TERM_WEIGHTS_SQL = COMMENT_TERM_WEIGHTS_SQL.replace("FROM votes", "FROM submissions")

"""Genre neighbours against a plain-Python version on made-up submitters."""

import collections
import datetime as dt
import itertools
import random

from voteleague import League
from voteleague.plans import similarity
from voteleague.plans.similarity import genre_similarity, genre_similarity_lsh
from voteleague.sources.schemas import ENRICHED_SUBMISSIONS, VOTES

GENRES = ["rock", "pop", "jazz", "folk", "soul", "funk"]


def brute_force(sets, k=5):
    out = []
    for season in {s for s, _ in sets}:
        people = {who: g for (s, who), g in sets.items() if s == season and g}
        for a, ga in people.items():
            scored = []
            for b, gb in people.items():
                if a == b or not (ga & gb):
                    continue
                scored.append((-(len(ga & gb) / len(ga | gb)), b, len(ga & gb)))
            for neg, b, shared in sorted(scored)[:k]:
                out.append((season, a, b, shared, round(-neg, 9)))
    return sorted(out)


def test_neighbours_with_many_identical_sets(spark):
    rng = random.Random(4)
    rows, sets = [], {}
    when = dt.datetime(2024, 1, 1)
    for season in (1, 2):
        for i in range(40):
            who = f"s{i:02d}"
            # Half the submitters share one of two sets; the rest are random.
            if i < 12:
                genres = ["rock", "pop"]
            elif i < 20:
                genres = ["jazz", "soul", "funk"]
            else:
                genres = rng.sample(GENRES, rng.randint(0, 3))
            for j, g in enumerate(genres or [None]):
                tags = None if g is None else [g]
                rows.append((f"t{i}{j}", "T", None, "A", who, when, None, "r", True, season,
                             [] if tags else None, tags, None))
            sets[(season, who)] = set(genres)
    subs = spark.createDataFrame(rows, ENRICHED_SUBMISSIONS)
    got = sorted((r["season"], r["a"], r["b"], r["shared"], round(r["jaccard"], 9))
                 for r in genre_similarity(League.of(submissions=subs)).collect())
    assert got == brute_force(sets)
    per_member = [len(list(g)) for _, g in itertools.groupby(got, key=lambda r: (r[0], r[1]))]
    assert max(per_member) == 5


def submitters(spark, sets):
    """One made-up submission per member, tagged with all their genres, given twice."""
    when = dt.datetime(2024, 1, 1)
    rows = [(f"t{who}", "T", None, "A", who, when, None, "r", True, season, [], sorted(genres), None)
            for (season, who), genres in sets.items()]
    return League.of(submissions=spark.createDataFrame(rows * 2, ENRICHED_SUBMISSIONS))


def test_most_neighbours_are_found_where_all_share_a_genre(spark):
    rng = random.Random(7)
    tastes = [rng.sample(range(300), 25) for _ in range(60)]
    sets = {(1, f"s{i:04d}"): {"pop", *(f"g{g}" for g in rng.sample(rng.choice(tastes), 12))} for i in range(900)}
    sets |= {(2, f"s{i:02d}"): {"pop", f"g{i % 7}", f"g{i % 5}"} for i in range(30)}
    sets |= {(3, f"s{i:03d}"): {"pop"} for i in range(200)}
    want = set(brute_force(sets))
    found = {(r.season, r.a, r.b, r.shared, round(r.jaccard, 9))
             for r in genre_similarity_lsh(submitters(spark, sets)).collect()}
    for season in (1, 2, 3):
        exact = {r for r in want if r[0] == season}
        assert len(found & exact) >= (0.9 if season == 1 else 1) * len(exact), season
    shared = {(s, a, b): len(sets[s, a] & sets[s, b]) for s, a, b, _, _ in found}
    assert all(shared[r[:3]] == r[3] for r in found) and len(found) <= 5 * len(sets)


def test_partners_are_counted_across_lists_of_likes(spark, monkeypatch):
    """Made-up votes; each voter's likes are cut into several lists."""
    monkeypatch.setattr(similarity, "LIKES_PER_LIST", 3)
    rng = random.Random(3)
    when = dt.datetime(2024, 1, 1)
    likes = {(season, f"v{v}", f"t{t:02d}") for season in (1, 2) for v in range(30)
             for t in rng.sample(range(40), rng.randint(1, 12))}
    votes = spark.createDataFrame([(t, v, when, 2, None, "r", s) for s, v, t in sorted(likes)], VOTES)
    by_voter = collections.defaultdict(list)
    for season, voter, track in likes:
        by_voter[season, voter].append(track)
    together = collections.Counter(p for tracks in by_voter.values() for p in itertools.permutations(tracks, 2))
    total = collections.Counter(track for _, _, track in likes)
    want = []
    for track in total:
        partners = sorted((-n, b) for (a, b), n in together.items() if a == track)[:10]
        want += [(track, i + 1, b, -n, total[track]) for i, (n, b) in enumerate(partners)]
    got = similarity.also_liked_tracks(League.of(votes=votes))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_sets_in_different_blocks_are_compared(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SETS_PER_BLOCK", 9)
    rng = random.Random(5)
    sets = {(season, f"s{i:02d}"): {f"g{g}" for g in rng.sample(range(12), rng.randint(1, 5))}
            for season in (1, 2) for i in range(60)}
    got = genre_similarity(submitters(spark, sets))
    assert sorted((r.season, r.a, r.b, r.shared, round(r.jaccard, 9)) for r in got.collect()) == brute_force(sets)


def test_among_equally_near_sets_the_smaller_ids_are_found(spark):
    sets = {(1, f"s{i:02d}"): {"pop", f"g{99 - i}"} for i in range(30)}
    got = genre_similarity_lsh(submitters(spark, sets))
    assert sorted((r.season, r.a, r.b, r.shared, round(r.jaccard, 9)) for r in got.collect()) == brute_force(sets)

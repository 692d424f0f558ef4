"""Reports over the hand-sized league, against answers worked out by hand."""

import pytest

from tests.league_rows import golden_league
from voteleague.plans import genres, outcomes, positions, rankings, text, voting


@pytest.fixture(scope="module")
def lg(spark):
    return golden_league(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_leaderboard_by_track_and_by_round(lg):
    assert rows(rankings.leaderboard(lg), "name", "points") == [("Ada", 4), ("Bo", 5), ("Cy", 5)]
    assert [r["name"] for r in rankings.leaderboard(lg).orderBy("rank").collect()] == [
        "Bo", "Cy", "Ada"]
    by_round = rows(rankings.leaderboard(lg, vote_scope="round"), "name", "points")
    assert by_round == [("Ada", 5), ("Bo", 0), ("Cy", 5)]


def test_song_popularity_lists_every_submitter(lg):
    got = [(r["song"], r["name"], r["points"])
           for r in rankings.song_popularity(lg).orderBy("rank").collect()]
    assert got == [("A - x", "Ada, Bo", 8), ("D - v", "Cy", 5), ("B - y", "Bo", 1),
                   ("A - z", "Cy", 0)]


def test_song_unpopularity_groups_by_song_and_name(lg):
    got = [(r["song"], r["name"], r["points"])
           for r in rankings.song_unpopularity(lg).orderBy("rank").collect()]
    assert got == [("A - z", "Cy", 0), ("B - y", "Bo", 1), ("A - x", "Ada", 4),
                   ("A - x", "Bo", 4), ("D - v", "Cy", 5)]


def test_artist_rankings(lg):
    assert [(r["artist"], r["picked"]) for r in
            rankings.artist_popularity(lg).orderBy("rank").collect()] == [
        ("A", 3), ("B", 1), ("C", 1), ("D", 1)]
    assert [r["artist"] for r in rankings.artist_unpopularity(lg).orderBy("rank").collect()] == [
        "B", "C", "D", "A"]


def test_zero_point_vote_hides_song_from_unvoted(lg):
    assert rows(rankings.unvoted_songs(lg), "song", "name", "round") == [("C - w", "Di", "Two")]


def test_point_breakdown_and_grid(lg):
    assert rows(voting.point_breakdown(lg), "name", "points", "cnt") == sorted([
        ("Ada", 3, 1), ("Bo", 3, 1), ("Cy", 2, 2), ("Bo", 2, 1), ("Ada", 0, 1), ("Ada", -1, 1),
        ("Cy", -1, 1)])
    assert rows(voting.point_matrix(lg), "name", "points", "cnt") == [
        ("Ada", 2, 0), ("Ada", 3, 1), ("Bo", 2, 1), ("Bo", 3, 1), ("Cy", 2, 2), ("Cy", 3, 0)]
    assert rows(voting.point_matrix_scaled(lg), "name", "points", "scaled") == [
        ("Ada", 2, 0.0), ("Ada", 3, 1.0), ("Bo", 2, 0.5), ("Bo", 3, 1.0), ("Cy", 2, 1.0),
        ("Cy", 3, 0.0)]


def test_voter_submitter_matrix(lg):
    got = rows(voting.voter_submitter_matrix(lg), "voter", "submitter", "points")
    assert got == sorted([
        ("Ada", "Ada", 0), ("Ada", "Bo", -1), ("Ada", "Cy", 3),
        ("Bo", "Ada", 3), ("Bo", "Bo", 0), ("Bo", "Cy", 2),
        ("Cy", "Ada", 2), ("Cy", "Bo", 1), ("Cy", "Cy", 0)])


def test_votes_given_pair(lg):
    got = [(r["round"], r["song"], r["points"], r["comment"]) for r in
           voting.votes_given(lg, voter="Cy", submitter="Bo").orderBy("rank").collect()]
    assert got == [("One", "B - y", 2, None), ("Two", "A - x", -1, None)]


def test_positions_and_trend(lg):
    assert rows(positions.position_votes(lg), "position", "votes") == [(1, 8), (2, 6), (3, 0)]
    trend = rows(positions.position_trend(lg), "position", "fitted", "fit_se")
    assert [round(v, 6) for _, v, _ in trend] == [8.666667, 4.666667, 0.666667]
    assert [round(v, 6) for _, _, v in trend] == [1.490712, 0.942809, 1.490712]
    (line,) = positions.cross_season_trend(lg).collect()
    assert (round(line["slope"], 6), round(line["intercept"], 6), line["n"]) == (
        -4.0, 12.666667, 3)


def test_round_outcomes(lg):
    assert rows(outcomes.round_scores(lg), "round", "track_uri", "score") == [
        ("One", "t1", 5), ("One", "t2", 1), ("One", "t3", 0), ("Two", "t1", -1), ("Two", "t4", 5)]
    assert rows(outcomes.round_winners(lg), "round", "track_uri") == [("One", "t1"), ("Two", "t4")]
    assert rows(outcomes.round_losers(lg), "round", "track_uri") == [("One", "t3"), ("Two", "t1")]


def test_votes_on_winners_and_losers(lg):
    assert rows(outcomes.winner_upvotes(lg), "name", "times", "votes") == [
        ("Ada", 1, 3), ("Bo", 2, 5), ("Cy", 1, 2), ("Di", 0, None)]
    assert rows(outcomes.winner_downvotes(lg), "name", "times", "votes") == [
        ("Ada", 0, None), ("Bo", 0, None), ("Cy", 1, -1), ("Di", 0, None)]
    assert rows(outcomes.loser_upvotes(lg), "name", "times", "votes") == [
        ("Ada", 0, None), ("Bo", 1, 3), ("Cy", 1, 2), ("Di", 0, None)]
    assert rows(outcomes.comment_only_votes(lg), "name", "times", "longest_comment") == [
        ("Ada", 1, "Don't love it"), ("Bo", 0, None), ("Cy", 0, None), ("Di", 0, None)]


def test_genres(lg):
    sub = rows(genres.submitted_genres(lg), "submitter", "genre", "cnt")
    assert sub == sorted([("Ada", "rock", 2), ("Ada", "indie", 1), ("Bo", "rock", 2),
                          ("Bo", "indie", 1), ("Cy", "dance", 1), ("Cy", "jazz", 1),
                          ("Cy", "pop", 1), ("Di", "folk", 1)])
    voted = rows(genres.voted_genres(lg), "voter", "genre", "cnt")
    assert voted == sorted([("Bo", "rock", 4), ("Bo", "indie", 2), ("Cy", "rock", 8),
                            ("Cy", "indie", 4)])
    popular = [(r["genre"], r["picked"]) for r in
               genres.genre_popularity(lg).orderBy("rank").collect()]
    assert popular == [("rock", 12), ("indie", 6), ("dance", 2), ("pop", 2), ("jazz", 1)]
    assert [r["genre"] for r in genres.genre_unpopularity(lg).orderBy("rank").collect()] == [
        "jazz", "dance", "pop", "indie", "rock"]
    sets = rows(genres.submitter_genre_sets(lg), "submitter", "genres")
    assert sets == [("Ada", ["indie", "rock"]), ("Bo", ["indie", "rock"]),
                    ("Cy", ["dance", "jazz", "pop"]), ("Di", ["folk"])]


def test_vote_comment_words(lg):
    got = rows(text.vote_comment_words(lg), "word", "cnt")
    assert got == [("Don", 1), ("Great", 1), ("caf", 1), ("great", 1), ("it", 1), ("love", 1),
                   ("t", 1)]
    assert text.submission_comment_words(lg).count() == 0


def test_person_filters(lg):
    assert rows(outcomes.winner_upvotes(lg, name="Bo"), "name", "times", "votes") == [("Bo", 2, 5)]
    assert rows(outcomes.comment_only_votes(lg, name="Zed"), "name") == []
    assert rows(genres.submitted_genres(lg, name="Di"), "submitter", "genre", "cnt") == [
        ("Di", "folk", 1)]
    assert rows(genres.voted_genres(lg, name="Bo", min_count=3), "voter", "genre", "cnt") == [
        ("Bo", "rock", 4)]


def test_single_position_season_has_no_line(spark):
    from tests.league_rows import golden_league
    one = golden_league(spark)
    one = one.replace(submissions=one.submissions.where("track_uri = 't4'"),
                      votes=one.votes.where("track_uri = 't4'"))
    (row,) = positions.position_trend(one).collect()
    assert row["fitted"] is None and row["fit_se"] is None


def test_point_matrix_wide(lg):
    wide = voting.point_matrix_wide(lg, 1)
    assert wide.columns == ["season", "name", "2", "3"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, "Ada", 0, 1), (1, "Bo", 1, 1),
                                                       (1, "Cy", 2, 0)]


def test_sparse_matrix_lists_only_pairs_joined_by_a_vote(lg):
    got = rows(voting.voter_submitter_matrix(lg, dense=False), "voter", "submitter", "points")
    assert got == sorted([("Ada", "Bo", -1), ("Ada", "Cy", 3), ("Bo", "Ada", 3), ("Bo", "Cy", 2),
                          ("Cy", "Ada", 2), ("Cy", "Bo", 1)])

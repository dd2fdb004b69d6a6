"""Quality checks on hand-built raw rows."""

from __future__ import annotations

from playlake.plans import quality
from tests.helpers import raw, review_l


def test_duplicate_check_counts_repeated_non_null_keys(spark):
    games = raw(spark, "games_list", [{"gameid": k} for k in ["1", "1", "1", "2", None, None]])
    row = quality.gameid_duplicate_check(games).first()
    assert (row.check, row.value, row.passed) == ("duplicate_count(gameid) = 0", 1, False)


def test_duplicate_check_passes_on_unique_keys(spark):
    games = raw(spark, "games_list", [{"gameid": k} for k in ["1", "2", None, None]])
    assert quality.gameid_duplicate_check(games).first().passed is True


def test_quarantine_reasons_in_rule_order(spark):
    rows = raw(spark, "reviews_l", [
        review_l("1", None, row_id="1", created="x", helpful="5000"),
        review_l("1", "p", row_id="2", created="x", helpful="5000"),
        review_l("1", "p", row_id="3", helpful="1,000"),
        review_l("1", "p", row_id="4"),
    ])
    got = sorted((r.row_id, r.reason) for r in quality.reviews_l_quarantine(rows).collect())
    assert got == [("1", "missing_required"), ("2", "bad_text_created"), ("3", "vote_over_cap")]


def test_reject_counts_treat_superseded_prices_as_dropped(spark):
    tables = {t: raw(spark, t, []) for t in quality.CLEANERS}
    tables["game_prices"] = raw(spark, "game_prices", [
        {"gameid": "1", "usd": "1.00", "date_acquired": "2021-01-01"},
        {"gameid": "1", "usd": "2.00", "date_acquired": "2021-01-02"},
        {"gameid": "2", "usd": None, "date_acquired": "2021-01-02"},
    ])
    out = {r.table_name: (r.raw_rows, r.kept_rows, r.dropped_rows)
           for r in quality.cleaning_reject_counts(tables).collect()}
    assert out["game_prices"] == (3, 1, 2)
    assert out["players"] == (0, 0, 0)


def test_duplicate_deliveries_compare_whole_content(spark):
    from playlake.plans import reports

    base = review_l("1", "p", review_id="r1")
    rows = raw(spark, "reviews_l", [
        dict(base, row_id="10"), dict(base, row_id="9"),                       # identical copies
        dict(base, row_id="3", review_id="r2"), dict(base, row_id="4", review_id="r2", language=None),
        dict(base, row_id="5", review_id="r3", language=""), dict(base, row_id="6", review_id="r3"),
        dict(base, row_id="7", review_id="r4"),                                # delivered once
        dict(base, row_id="8", review_id=None), dict(base, row_id="11", review_id=None),
    ])
    got = {r.review_id: (r.copies, r.row_ids, r.identical)
           for r in reports.duplicate_review_deliveries(rows).collect()}
    assert got == {"r1": (2, ["9", "10"], True), "r2": (2, ["3", "4"], False), "r3": (2, ["5", "6"], False)}

"""Reference SQL (DuckDB dialect) for the analytical reports and checks."""

from playlake.plans.silver_sql import REVIEWS_L_KEPT, WS, WS_RUN, json_list_sql, with_clean
from playlake.schemas import RAW_COLUMNS

STRICT_KEY = "lower(trim({c}, " + WS + "))"
COLLAPSED_KEY = "lower(trim(regexp_replace({c}, " + WS_RUN + ", ' ', 'g'), " + WS + "))"
_IDS_NUMERIC = "list({v} ORDER BY try_cast({v} AS DECIMAL(38,0)) NULLS FIRST, {v})"
_ISO = ("(CASE WHEN regexp_matches(trim(date_acquired, " + WS + "), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') "
        "THEN try_cast(trim(date_acquired, " + WS + ") AS DATE) END)")

GAMEID_DUPLICATE_CHECK_SQL = """
SELECT 'duplicate_count(gameid) = 0' AS "check", CAST(count(*) AS BIGINT) AS value, count(*) = 0 AS passed
FROM (SELECT gameid FROM games_list WHERE gameid IS NOT NULL GROUP BY gameid HAVING count(*) > 1)
"""


def _dup(table: str, cols: list[str]) -> str:
    keys = ", ".join(cols)
    cond = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
            f"CAST(count(*) AS BIGINT) AS value, count(*) = 0 AS passed FROM "
            f"(SELECT {keys} FROM {table} WHERE {cond} GROUP BY {keys} HAVING count(*) > 1)")


RAW_KEY_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join([
    _dup("games_list", ["gameid"]), _dup("players", ["playerid"]),
    _dup("purchased_games", ["playerid"]), _dup("reviews_s", ["reviewid"]),
    _dup("reviews_l", ["review_id"]), _dup("reviews_l", ["row_id"]),
    _dup("games_description", ["name"]), _dup("game_prices", ["gameid", "date_acquired"]),
])

GAME_PRICE_HISTORY_STATS_SQL = f"""{with_clean("game_prices")},
obs AS (
  SELECT gameid, d, try_cast(replace(usd, ',', '') AS DOUBLE) AS v
  FROM (SELECT gameid, usd, {_ISO} AS d FROM game_prices)
  WHERE gameid IS NOT NULL AND usd IS NOT NULL AND d IS NOT NULL
    AND try_cast(replace(usd, ',', '') AS DOUBLE) IS NOT NULL
)
SELECT o.gameid, CAST(count(*) AS BIGINT) AS observations, min(v) AS min_usd, max(v) AS max_usd,
       min(d) AS first_date, max(d) AS last_date, any_value(p.usd) AS latest_usd
FROM obs o LEFT JOIN game_prices_clean p ON o.gameid = p.gameid
GROUP BY o.gameid
"""

DESCRIPTION_GENRE_OVERRIDE_REPORT_SQL = f"""{with_clean("games_list", "games_description")}
SELECT g.gameid, g.game_name, g.genres AS catalogue_genres, d.genres AS description_genres,
       coalesce(list_sort(list_distinct(g.genres)) = list_sort(list_distinct(d.genres)), false) AS same_set
FROM games_list_clean g JOIN games_description_clean d
  ON {COLLAPSED_KEY.format(c="g.game_name")} = {COLLAPSED_KEY.format(c="d.game_name")}
WHERE g.gameid IS NOT NULL AND g.game_name IS NOT NULL
"""

TITLE_RESOLUTION_FANOUT_SQL = f"""{with_clean("reviews_m", "games_list")},
cat AS (SELECT gameid, {STRICT_KEY.format(c="game_name")} AS sk, {COLLAPSED_KEY.format(c="game_name")} AS ck
        FROM games_list_clean WHERE gameid IS NOT NULL AND game_name IS NOT NULL),
t AS (SELECT game_name, count(*) AS n FROM reviews_m_clean GROUP BY game_name)
SELECT t.game_name, CAST(t.n AS BIGINT) AS reviews_cnt,
  CAST((SELECT count(*) FROM cat WHERE cat.sk = {STRICT_KEY.format(c="t.game_name")}) AS BIGINT) AS strict_matches,
  CAST((SELECT count(*) FROM cat WHERE cat.ck = {COLLAPSED_KEY.format(c="t.game_name")}) AS BIGINT) AS collapsed_matches,
  CAST((SELECT count(DISTINCT gameid) FROM cat WHERE cat.ck = {COLLAPSED_KEY.format(c="t.game_name")}) AS BIGINT) AS distinct_games
FROM t
"""

SHARED_TITLE_GAMES_SQL = f"""{with_clean("games_list")},
p AS (SELECT DISTINCT {COLLAPSED_KEY.format(c="game_name")} AS title_key, gameid
      FROM games_list_clean WHERE gameid IS NOT NULL AND game_name IS NOT NULL)
SELECT title_key, CAST(count(*) AS BIGINT) AS games_cnt, {_IDS_NUMERIC.format(v="gameid")} AS gameids
FROM p GROUP BY title_key HAVING count(*) >= 2
"""

UNMATCHED_REVIEW_TITLES_SQL = f"""{with_clean("reviews_m", "games_list")},
known AS (SELECT DISTINCT {COLLAPSED_KEY.format(c="game_name")} AS k FROM games_list_clean
          WHERE gameid IS NOT NULL AND game_name IS NOT NULL)
SELECT {COLLAPSED_KEY.format(c="game_name")} AS title_key, CAST(count(*) AS BIGINT) AS reviews_cnt
FROM reviews_m_clean
WHERE {COLLAPSED_KEY.format(c="game_name")} NOT IN (SELECT k FROM known)
GROUP BY 1
"""

ORPHAN_REVIEWS_REPORT_SQL = f"""{with_clean("games_list", "reviews_l", "reviews_s")},
ids AS (SELECT DISTINCT gameid FROM games_list_clean WHERE gameid IS NOT NULL),
nids AS (SELECT DISTINCT try_cast(gameid AS BIGINT) AS gameid FROM games_list_clean
         WHERE regexp_matches(gameid, '^[+-]?[0-9]+$') AND try_cast(gameid AS BIGINT) IS NOT NULL)
SELECT 'reviews_l' AS source, CAST(count(*) AS BIGINT) AS reviews_cnt,
       CAST(count(*) FILTER (WHERE gameid NOT IN (SELECT gameid FROM ids)) AS BIGINT) AS orphan_reviews_cnt,
       CAST(count(DISTINCT gameid) FILTER (WHERE gameid NOT IN (SELECT gameid FROM ids)) AS BIGINT) AS orphan_games_cnt
FROM reviews_l_clean
UNION ALL
SELECT 'reviews_s', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE gameid NOT IN (SELECT gameid FROM nids)) AS BIGINT),
       CAST(count(DISTINCT gameid) FILTER (WHERE gameid NOT IN (SELECT gameid FROM nids)) AS BIGINT)
FROM reviews_s_clean
"""

GAME_DISTINCT_PLAYERS_EXACT_SQL = f"""{with_clean("reviews_l")}
SELECT gameid, CAST(count(DISTINCT playerid) AS BIGINT) AS distinct_players, CAST(count(*) AS BIGINT) AS reviews_cnt
FROM reviews_l_clean
WHERE gameid IS NOT NULL AND playerid IS NOT NULL AND recommended IS NOT NULL AND hours_played IS NOT NULL
GROUP BY gameid
"""

GAME_OWNER_COUNTS_SQL = f"""{with_clean("purchased_games")},
e AS (SELECT playerid, unnest(library) AS gameid FROM purchased_games_clean)
SELECT gameid, CAST(count(DISTINCT playerid) AS BIGINT) AS owners, CAST(count(*) AS BIGINT) AS entries
FROM e GROUP BY gameid
"""

PLAYER_LIBRARY_SUMMARY_SQL = f"""{with_clean("purchased_games")}
SELECT playerid, CAST(count(*) AS BIGINT) AS library_rows, CAST(sum(len(library)) AS BIGINT) AS entries,
       CAST(len(list_distinct(flatten(list(library)))) AS BIGINT) AS distinct_games
FROM purchased_games_clean GROUP BY playerid
"""

REVIEWS_BY_OWNERS_SQL = f"""{with_clean("reviews_l", "purchased_games")},
owned AS (SELECT DISTINCT playerid, unnest(library) AS gameid FROM purchased_games_clean),
r AS (
  SELECT l.gameid, l.recommended, o.playerid IS NOT NULL AS owner
  FROM reviews_l_clean l LEFT JOIN owned o ON l.playerid = o.playerid AND l.gameid = o.gameid
)
SELECT gameid, CAST(count(*) AS BIGINT) AS reviews_cnt,
       CAST(count(*) FILTER (WHERE owner) AS BIGINT) AS owner_reviews_cnt,
       CAST(count(*) FILTER (WHERE owner AND recommended) AS DOUBLE) / nullif(count(*) FILTER (WHERE owner), 0) AS owner_recommendation_rate,
       CAST(count(*) FILTER (WHERE NOT owner AND recommended) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT owner), 0) AS other_recommendation_rate
FROM r GROUP BY gameid
"""

SHORT_REVIEW_GAME_SUMMARY_SQL = f"""{with_clean("reviews_s")}
SELECT gameid, CAST(count(*) AS BIGINT) AS reviews_cnt, CAST(count(DISTINCT playerid) AS BIGINT) AS players_cnt,
       CAST(sum(helpful) AS BIGINT) AS helpful_total, CAST(sum(funny) AS BIGINT) AS funny_total,
       min(posted_date) AS first_posted, max(posted_date) AS last_posted
FROM reviews_s_clean GROUP BY gameid
"""

REVIEW_LANGUAGE_MIX_SQL = f"""{with_clean("reviews_l")}
SELECT language, CAST(count(*) AS BIGINT) AS reviews_cnt,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM reviews_l_clean) AS share,
       CAST(sum(CASE WHEN recommended THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS recommendation_rate,
       avg(hours_played / 60.0) AS avg_hours_played
FROM reviews_l_clean GROUP BY language
"""

REVIEW_FLAG_FEEDBACK_SQL = f"""{with_clean("reviews_l")}
SELECT received_for_free, written_during_early_access, CAST(count(*) AS BIGINT) AS reviews_cnt,
       CAST(sum(CASE WHEN recommended THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS recommendation_rate,
       avg(hours_played / 60.0) AS avg_hours_played, CAST(count(DISTINCT gameid) AS BIGINT) AS games_cnt
FROM reviews_l_clean GROUP BY received_for_free, written_during_early_access
"""

HOT_GAME_REVIEW_SHARE_SQL = f"""{with_clean("reviews_l")},
g AS (SELECT gameid, count(*) AS n FROM reviews_l_clean GROUP BY gameid)
SELECT gameid, CAST(n AS BIGINT) AS reviews_cnt, n / (SELECT CAST(sum(n) AS DOUBLE) FROM g) AS share,
       CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS review_rank
FROM g
"""

PLAYER_COUNTRY_CONFLICTS_SQL = f"""{with_clean("players")},
d AS (SELECT DISTINCT playerid, country FROM players_clean)
SELECT playerid, list_sort(list(country)) AS countries, list_sort(list(country))[1] AS chosen_country
FROM d GROUP BY playerid HAVING count(*) >= 2
"""

_CONTENT = [c for c in RAW_COLUMNS["reviews_l"] if c not in ("row_id", "review_id")]

DUPLICATE_REVIEW_DELIVERIES_SQL = f"""
WITH d AS (SELECT review_id FROM reviews_l WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1),
r AS (SELECT * FROM reviews_l WHERE review_id IN (SELECT review_id FROM d))
SELECT review_id, CAST(count(*) AS BIGINT) AS copies,
       list(row_id ORDER BY try_cast(row_id AS DECIMAL(38,0)) NULLS FIRST, row_id) AS row_ids,
       count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in _CONTENT)})) = 1 AS identical
FROM r GROUP BY review_id
"""

REVIEWS_L_QUARANTINE_SQL = f"""
SELECT row_id, review_id, CASE
  WHEN app_id IS NULL OR app_name IS NULL OR language IS NULL OR review IS NULL OR votes_helpful IS NULL
    OR votes_funny IS NULL OR author_playtime_at_review IS NULL OR recommended IS NULL
    OR received_for_free IS NULL OR written_during_early_access IS NULL OR author_steamid IS NULL
    THEN 'missing_required'
  WHEN NOT coalesce(regexp_matches(text_created, '^[+-]?[0-9]+$') AND try_cast(text_created AS BIGINT) IS NOT NULL, false)
    THEN 'bad_text_created'
  ELSE 'vote_over_cap' END AS reason
FROM reviews_l WHERE NOT coalesce(({REVIEWS_L_KEPT}), false)
"""

def _credit_performance_sql(column: str, name: str) -> str:
    names = json_list_sql(f"replace({column}, '''', '\"')")
    return f"""{with_clean("reviews_l")},
d AS (
  SELECT DISTINCT gameid, credit FROM (
    SELECT gameid, unnest(names) AS credit FROM (
      SELECT gameid, {names} AS names FROM games_list WHERE gameid IS NOT NULL AND title IS NOT NULL
    ) WHERE names IS NOT NULL
  ) WHERE credit IS NOT NULL
),
g AS (
  SELECT gameid, count(*) AS n, count(*) FILTER (WHERE recommended) AS pos, sum(hours_played / 60.0) AS h
  FROM reviews_l_clean WHERE recommended IS NOT NULL AND hours_played IS NOT NULL GROUP BY gameid
)
SELECT credit AS {name}, CAST(count(*) AS BIGINT) AS games_cnt, CAST(sum(n) AS BIGINT) AS reviews_cnt,
       CAST(sum(pos) AS DOUBLE) / sum(n) AS recommendation_rate, sum(h) / sum(n) AS avg_hours_played
FROM d JOIN g ON d.gameid = g.gameid GROUP BY credit
"""


DEVELOPER_PERFORMANCE_SQL = _credit_performance_sql("developers", "developer")
PUBLISHER_PERFORMANCE_SQL = _credit_performance_sql("publishers", "publisher")

PLAYER_LIBRARY_VALUE_SQL = f"""{with_clean("purchased_games", "game_prices")},
owned AS (SELECT DISTINCT playerid, unnest(library) AS gameid FROM purchased_games_clean)
SELECT o.playerid, CAST(count(*) AS BIGINT) AS owned_games, CAST(count(p.usd) AS BIGINT) AS priced_games,
       sum(p.usd) AS library_value_usd
FROM owned o LEFT JOIN game_prices_clean p ON o.gameid = p.gameid
GROUP BY o.playerid
"""

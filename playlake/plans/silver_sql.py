"""Reference SQL (DuckDB dialect) for the cleaning jobs, over the raw feeds as views.

Each constant states what one cleaning job returns, written row by row and
without the Spark implementation's structure; tests compare the two.
"""

# Whitespace set of the title keys and trims: space, tab, LF, CR, VT, FF.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
WS_RUN = r"'[ \t\n\r\v\f]+'"
FLAT_ARRAY = r"""'^\[([^\[\]{}"]|"([^"\\]|\\.)*")*\]$'"""


def _iso_date(col: str) -> str:
    t = f"trim({col}, {WS})"
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_cast({t} AS DATE) END)"


def json_list_sql(text: str) -> str:
    """A flat JSON array of text parsed to VARCHAR[]; NULL when the text is not one."""
    t = f"trim({text}, {WS})"
    return f"""(CASE WHEN regexp_matches({t}, {FLAT_ARRAY}) THEN try(from_json({t}, '["VARCHAR"]')) END)"""


CLEAN_GAMES_LIST_SQL = f"""
SELECT gameid, game_name, genres, release_date FROM (
  SELECT gameid, title AS game_name,
         {json_list_sql("replace(genres, '''', '\"')")} AS genres,
         {_iso_date("release_date")} AS release_date
  FROM games_list WHERE gameid IS NOT NULL AND title IS NOT NULL
) WHERE genres IS NOT NULL
"""

CLEAN_PLAYERS_SQL = """
SELECT playerid, country FROM players WHERE playerid IS NOT NULL AND country IS NOT NULL
"""

CLEAN_GAME_PRICES_SQL = f"""
SELECT gameid, CAST(replace(usd, ',', '') AS DOUBLE) AS usd FROM (
  SELECT gameid, usd, row_number() OVER (PARTITION BY gameid ORDER BY d DESC, usd DESC) AS rn
  FROM (SELECT gameid, usd, {_iso_date("date_acquired")} AS d FROM game_prices)
  WHERE gameid IS NOT NULL AND usd IS NOT NULL AND d IS NOT NULL
) WHERE rn = 1
"""

CLEAN_PURCHASED_GAMES_SQL = """
SELECT playerid, CAST(from_json(library, '["INTEGER"]') AS VARCHAR[]) AS library
FROM purchased_games WHERE playerid IS NOT NULL AND library IS NOT NULL
"""

CLEAN_REVIEWS_S_SQL = f"""
SELECT CAST(playerid AS BIGINT) AS playerid, CAST(gameid AS BIGINT) AS gameid, review,
       CAST(helpful AS INTEGER) AS helpful, CAST(funny AS INTEGER) AS funny, pd AS posted_date
FROM (SELECT *, {_iso_date("posted")} AS pd FROM reviews_s)
WHERE playerid IS NOT NULL AND gameid IS NOT NULL AND review IS NOT NULL
  AND helpful IS NOT NULL AND funny IS NOT NULL AND pd IS NOT NULL
"""

CLEAN_REVIEWS_M_SQL = f"""
SELECT CAST(replace(hours_played, ',', '') AS DOUBLE) AS hours_played,
       CAST(helpful AS INTEGER) AS helpful, CAST(funny AS INTEGER) AS funny,
       lower(trim(recommendation, {WS})) = 'recommended' AS recommended, game_name
FROM reviews_m
WHERE hours_played IS NOT NULL AND helpful IS NOT NULL AND funny IS NOT NULL AND game_name IS NOT NULL
  AND regexp_matches(helpful, '^-?[0-9]+$') AND try_cast(helpful AS BIGINT) <= 1000
  AND regexp_matches(funny, '^-?[0-9]+$') AND try_cast(funny AS BIGINT) <= 1000
  AND lower(trim(recommendation, {WS})) IN ('recommended', 'not recommended')
"""

CLEAN_GAMES_DESCRIPTION_SQL = f"""
SELECT name AS game_name, short_description,
       regexp_replace(long_description, '^About This Game\\n\\t*', '') AS long_description,
       pg AS genres, rd AS release_date, overall_player_rating
FROM (
  SELECT *,
    {json_list_sql("CASE WHEN starts_with(trim(genres, " + WS + "), '[\"') THEN genres ELSE replace(genres, '''', '\"') END")} AS pg,
    CASE WHEN regexp_matches(release_date, '^[0-9]{{1,2}} [A-Za-z]{{3}}, [0-9]{{4}}$')
         THEN CAST(try_strptime(release_date, '%d %b, %Y') AS DATE) END AS rd
  FROM games_description
)
WHERE name IS NOT NULL AND short_description IS NOT NULL AND long_description IS NOT NULL
  AND genres IS NOT NULL AND overall_player_rating IS NOT NULL AND pg IS NOT NULL AND rd IS NOT NULL
"""

REVIEWS_L_KEPT = """
app_id IS NOT NULL AND app_name IS NOT NULL AND language IS NOT NULL AND review IS NOT NULL
AND votes_helpful IS NOT NULL AND votes_funny IS NOT NULL AND author_playtime_at_review IS NOT NULL
AND recommended IS NOT NULL AND received_for_free IS NOT NULL
AND written_during_early_access IS NOT NULL AND author_steamid IS NOT NULL
AND regexp_matches(text_created, '^[+-]?[0-9]+$') AND try_cast(text_created AS BIGINT) IS NOT NULL
AND regexp_matches(votes_helpful, '^[+-]?[0-9]+$') AND try_cast(votes_helpful AS BIGINT) <= 1000
AND regexp_matches(votes_funny, '^[+-]?[0-9]+$') AND try_cast(votes_funny AS BIGINT) <= 1000
"""


def _flag(col: str) -> str:
    return f"(lower({col}) IN ('true', 't', '1'))"


CLEAN_REVIEWS_L_SQL = f"""
SELECT app_id AS gameid, app_name AS game_name, language, review,
       DATE '1970-01-01' + CAST(floor(CAST(text_created AS BIGINT) / 86400.0) AS INTEGER) AS posted_date,
       {_flag("recommended")} AS recommended,
       CAST(votes_helpful AS INTEGER) AS helpful, CAST(votes_funny AS INTEGER) AS funny,
       {_flag("received_for_free")} AS received_for_free,
       {_flag("written_during_early_access")} AS written_during_early_access,
       author_steamid AS playerid, CAST(author_playtime_at_review AS DOUBLE) AS hours_played
FROM reviews_l WHERE {REVIEWS_L_KEPT}
"""

CLEANING_SQL = {
    "games_list": CLEAN_GAMES_LIST_SQL,
    "players": CLEAN_PLAYERS_SQL,
    "game_prices": CLEAN_GAME_PRICES_SQL,
    "purchased_games": CLEAN_PURCHASED_GAMES_SQL,
    "reviews_s": CLEAN_REVIEWS_S_SQL,
    "reviews_m": CLEAN_REVIEWS_M_SQL,
    "games_description": CLEAN_GAMES_DESCRIPTION_SQL,
    "reviews_l": CLEAN_REVIEWS_L_SQL,
}


def with_clean(*tables: str) -> str:
    """A WITH clause naming each cleaned table ``<table>_clean``."""
    return "WITH " + ",\n".join(f"{t}_clean AS ({CLEANING_SQL[t]})" for t in tables)

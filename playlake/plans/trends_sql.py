"""DuckDB statements that define the affinity and trend reports over the raw feeds."""

from __future__ import annotations

from playlake.plans.reports_sql import _ISO
from playlake.plans.silver_sql import with_clean

_OWNED = """owned AS (
  SELECT DISTINCT playerid, gameid FROM (SELECT playerid, unnest(library) AS gameid FROM purchased_games_clean)
),
owners AS (SELECT gameid, count(*) AS n FROM owned GROUP BY gameid)"""

_SIMILAR = """common AS (
  SELECT a.gameid, b.gameid AS similar_gameid, count(*) AS common_owners
  FROM owned a JOIN owned b ON a.playerid = b.playerid AND a.gameid <> b.gameid
  GROUP BY ALL
),
scored AS (
  SELECT c.*, common_owners / (x.n + y.n - common_owners) AS similarity
  FROM common c JOIN owners x ON x.gameid = c.gameid JOIN owners y ON y.gameid = c.similar_gameid
),
top_ten AS (
  SELECT gameid, CAST(row_number() OVER (
    PARTITION BY gameid ORDER BY similarity DESC, common_owners DESC, CAST(similar_gameid AS BIGINT)) AS INT) AS rank,
    similar_gameid, common_owners, similarity
  FROM scored QUALIFY rank <= 10
)"""

SIMILAR_GAMES_SQL = f"""{with_clean("purchased_games")}, {_OWNED}, {_SIMILAR}
SELECT * FROM top_ten
"""

PLAYER_GAME_RECOMMENDATIONS_SQL = f"""{with_clean("purchased_games")}, {_OWNED}, {_SIMILAR},
candidates AS (
  SELECT o.playerid, s.similar_gameid AS gameid, count(DISTINCT o.gameid) AS supporting_games
  FROM owned o JOIN top_ten s ON s.gameid = o.gameid
  GROUP BY ALL
)
SELECT playerid, CAST(row_number() OVER (
         PARTITION BY playerid ORDER BY supporting_games DESC, n DESC, CAST(gameid AS BIGINT)) AS INT) AS rank,
       gameid, supporting_games
FROM candidates ANTI JOIN owned USING (playerid, gameid) JOIN owners USING (gameid)
QUALIFY rank <= 10
"""

PRICE_PERIOD_FEEDBACK_SQL = f"""{with_clean("reviews_l")},
days AS (
  SELECT gameid, d, CAST(replace(max(usd), ',', '') AS DOUBLE) AS price
  FROM (SELECT gameid, usd, {_ISO} AS d FROM game_prices)
  WHERE gameid IS NOT NULL AND d IS NOT NULL AND try_cast(replace(usd, ',', '') AS DOUBLE) IS NOT NULL
  GROUP BY gameid, d
),
changes AS (
  SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY gameid ORDER BY d) AS before FROM days)
  WHERE price IS DISTINCT FROM before
),
periods AS (
  SELECT gameid, d AS valid_from, CAST(lead(d) OVER (PARTITION BY gameid ORDER BY d) - 1 AS DATE) AS valid_to, price AS price_usd
  FROM changes
)
SELECT p.gameid, valid_from, valid_to, price_usd, count(r.gameid) AS reviews_cnt,
       count(*) FILTER (WHERE r.recommended) AS positive_cnt
FROM periods p LEFT JOIN reviews_l_clean r
  ON r.gameid = p.gameid AND r.posted_date >= valid_from AND (valid_to IS NULL OR r.posted_date <= valid_to)
GROUP BY ALL
"""

GAME_RATING_TREND_SQL = f"""{with_clean("reviews_l")}
SELECT d.gameid, d.posted_date, count(*) FILTER (WHERE r.posted_date = d.posted_date) AS reviews_cnt,
       count(*) FILTER (WHERE r.posted_date > d.posted_date - 30) AS recent_reviews_cnt,
       count(*) AS overall_reviews_cnt,
       avg(CAST(r.recommended AS INT)) FILTER (WHERE r.posted_date > d.posted_date - 30) AS recent_recommendation_rate,
       avg(CAST(r.recommended AS INT)) AS overall_recommendation_rate
FROM (SELECT DISTINCT gameid, posted_date FROM reviews_l_clean) d
JOIN reviews_l_clean r ON r.gameid = d.gameid AND r.posted_date <= d.posted_date
GROUP BY ALL
"""

REVIEW_WORD_FEEDBACK_SQL = rf"""{with_clean("reviews_l")},
words AS (
  SELECT language, recommended, unnest(list_distinct(regexp_extract_all(lower(review), '[\p{{L}}\p{{M}}\p{{Nd}}]+'))) AS word
  FROM reviews_l_clean
),
languages AS (SELECT language, avg(CAST(recommended AS INT)) AS rate FROM reviews_l_clean GROUP BY language)
SELECT language, word, count(*) AS reviews_cnt, avg(CAST(recommended AS INT)) AS recommendation_rate,
       any_value(rate) AS language_recommendation_rate
FROM words JOIN languages USING (language) GROUP BY language, word
"""

"""DuckDB statements that define the market reports over the raw feeds."""

from __future__ import annotations

from playlake.plans.reports_sql import _ISO
from playlake.plans.silver_sql import WS, json_list_sql, with_clean

PLAYER_REVIEW_RETENTION_SQL = f"""{with_clean("reviews_l", "reviews_s")},
active AS (
  SELECT DISTINCT playerid, CAST(date_trunc('month', posted_date) AS DATE) AS month FROM (
    SELECT playerid, posted_date FROM reviews_l_clean
    UNION ALL SELECT CAST(playerid AS VARCHAR), posted_date FROM reviews_s_clean)
  WHERE posted_date IS NOT NULL
),
cohorts AS (SELECT playerid, min(month) AS cohort_month FROM active GROUP BY playerid),
sizes AS (SELECT cohort_month, count(*) AS cohort_players FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_players,
       count(*) AS active_players, count(*) / any_value(cohort_players) AS retention_rate
FROM active JOIN cohorts USING (playerid) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_players
"""

LOCALISATION_DEMAND_SQL = f"""{with_clean("reviews_l")},
listed AS (
  SELECT * FROM (SELECT gameid, {json_list_sql("replace(supported_languages, '''', '\"')")} AS languages FROM games_list)
  WHERE gameid IS NOT NULL AND languages IS NOT NULL
),
supports AS (SELECT DISTINCT gameid, lower(trim(l, {WS})) AS language FROM (SELECT gameid, unnest(languages) AS l FROM listed)),
reviews AS (
  SELECT r.gameid, lower(trim(r.language, {WS})) AS language, CAST(recommended AS INT) AS positive, s.gameid IS NOT NULL AS supported
  FROM reviews_l_clean r LEFT JOIN supports s ON s.gameid = r.gameid AND s.language = lower(trim(r.language, {WS}))
  WHERE r.gameid IN (SELECT gameid FROM listed)
),
rates AS (SELECT gameid, avg(positive) AS rate FROM reviews WHERE supported GROUP BY gameid)
SELECT gameid, language, count(*) AS reviews_cnt, avg(positive) AS recommendation_rate, supported,
       any_value(rate) AS supported_recommendation_rate
FROM reviews LEFT JOIN rates USING (gameid) GROUP BY gameid, language, supported
"""

REGIONAL_PRICE_GAPS_SQL = f"""WITH observed AS (
  SELECT gameid, {_ISO} AS d, usd, unnest(['eur', 'gbp', 'jpy', 'rub']) AS currency, unnest([eur, gbp, jpy, rub]) AS text
  FROM game_prices
),
newest AS (
  SELECT gameid, currency, CAST(replace(usd, ',', '') AS DOUBLE) AS price_usd, CAST(replace(text, ',', '') AS DOUBLE) AS price
  FROM observed
  WHERE gameid IS NOT NULL AND d IS NOT NULL AND regexp_full_match(replace(usd, ',', ''), '-?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(replace(text, ',', ''), '-?[0-9]+(\\.[0-9]+)?')
  QUALIFY row_number() OVER (PARTITION BY gameid, currency ORDER BY d DESC, usd DESC, text DESC) = 1
),
rates AS (
  SELECT *, median(price / price_usd) OVER (PARTITION BY currency) AS usual_rate FROM newest WHERE price_usd > 0 AND price > 0
)
SELECT gameid, currency, price_usd, price, usual_rate, price / (price_usd * usual_rate) AS relative_price FROM rates
"""

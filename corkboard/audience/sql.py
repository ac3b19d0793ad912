"""Reference DuckDB SQL for the audience queries."""

from __future__ import annotations

from corkboard.operators.sql import PINS, cleaned

_POSTS = f"""(
    SELECT ind, category, poster_name FROM {PINS}
    UNION ALL SELECT ind, category, poster_name FROM {cleaned("pin", "source_pin")} ANTI JOIN {PINS} USING (ind))"""

CLICKS = """(
    SELECT DISTINCT click_id, nullif(viewer_name, 'User Info Error') AS viewer_name, ind, clicked_at
    FROM post_clicks WHERE clicked_at IS NOT NULL AND ind IS NOT NULL)"""

DAILY_CLICK_REPORT = f"""
WITH kept AS (SELECT *, clicked_at::DATE AS click_date FROM {CLICKS} JOIN {_POSTS} USING (ind)),
days AS (
    SELECT click_date, category, count(*) AS clicks, count(DISTINCT ind) AS posts,
           count(DISTINCT viewer_name) AS viewers
    FROM kept GROUP BY ALL)
SELECT *,
       (SELECT count(DISTINCT viewer_name) FROM kept k
        WHERE k.category IS NOT DISTINCT FROM d.category
          AND k.click_date BETWEEN d.click_date - 6 AND d.click_date) AS week_viewers,
       clicks / sum(clicks) OVER (PARTITION BY click_date) AS click_share
FROM days d"""

FOLLOW_ATTRIBUTION = f"""
SELECT follow_id, f.poster_name, count(click_id) OVER (PARTITION BY follow_id) AS leading_clicks,
       click_id, clicked_at, ind, category
FROM profile_follows f LEFT JOIN (FROM {CLICKS} JOIN {_POSTS} USING (ind)) c
    ON viewer_name = follower_name AND c.poster_name = f.poster_name
   AND clicked_at BETWEEN followed_at - INTERVAL 24 HOUR AND followed_at
WHERE follower_name <> 'User Info Error' AND f.poster_name <> 'User Info Error'
QUALIFY row_number() OVER (PARTITION BY follow_id ORDER BY clicked_at DESC, click_id DESC) = 1"""

RELATED_POSTS = f"""
WITH pairs AS (
    SELECT a.ind, b.ind AS related_ind, count(DISTINCT viewer_name) AS shared_viewers
    FROM {CLICKS} a JOIN {CLICKS} b USING (viewer_name)
    WHERE a.ind <> b.ind AND abs(epoch_us(a.clicked_at) - epoch_us(b.clicked_at)) <= 1800000000 GROUP BY ALL),
reach AS (SELECT ind AS related_ind, count(DISTINCT viewer_name) AS related_viewers FROM {CLICKS} GROUP BY ind)
SELECT ind,
       row_number() OVER (PARTITION BY ind ORDER BY shared_viewers DESC, related_viewers, related_ind)::INTEGER
           AS related_rank,
       related_ind, shared_viewers, related_viewers
FROM pairs JOIN reach USING (related_ind) QUALIFY related_rank <= 10"""

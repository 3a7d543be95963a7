"""Reference SQL for the derived jobs, for DuckDB over the raw tables registered as views under
their names. Each constant states what its job returns, without any store."""

from tessera.plans.grid_sql import GRID_CELLS_CTE
from tessera.plans.station_sql import STATION_STORE_CELLS_SQL

DAILY_STATISTICS_SQL = f"""
SELECT date_trunc('day', time)::TIMESTAMP AS time, station, level, count(*) AS reports,
       avg(air_temperature) AS temperature_mean, min(air_temperature) AS temperature_min,
       max(air_temperature) AS temperature_max, max(wind_speed) AS wind_max, sum(precipitation) AS precipitation_total
FROM ({STATION_STORE_CELLS_SQL}) GROUP BY ALL
"""

GRID_NORMALS_SQL = GRID_CELLS_CTE + """
SELECT time, lat, lon, t2m, avg(t2m) OVER (PARTITION BY lat, lon, hour(time)) AS normal
FROM g WHERE t2m IS NOT NULL
"""

GRID_FILLED_GAPS_SQL = GRID_CELLS_CTE + """
, d AS (SELECT a.time, a.lat, a.lon, g.t2m FROM axes a LEFT JOIN g USING (time, lat, lon)),
k AS (SELECT * FROM d WHERE t2m IS NOT NULL)
SELECT d.time, d.lat, d.lon,
       b.t2m + (a.t2m - b.t2m) * epoch(d.time - b.time) / epoch(a.time - b.time) AS t2m,
       b.time AS before, a.time AS after
FROM d ASOF JOIN k b ON d.lat = b.lat AND d.lon = b.lon AND d.time > b.time
ASOF JOIN k a ON d.lat = a.lat AND d.lon = a.lon AND d.time < a.time
WHERE d.t2m IS NULL
"""

# The eight values are added in order, so that equal days tie exactly.
GRID_WETTEST_DAY_SQL = GRID_CELLS_CTE + """
, r AS (SELECT time, lat, lon, tp::DOUBLE AS p FROM g WHERE tp IS NOT NULL),
t AS (SELECT time, lat, lon, lead(time, 7) OVER w - time AS span,
             p + lead(p, 1) OVER w + lead(p, 2) OVER w + lead(p, 3) OVER w + lead(p, 4) OVER w
               + lead(p, 5) OVER w + lead(p, 6) OVER w + lead(p, 7) OVER w AS total
      FROM r WINDOW w AS (PARTITION BY lat, lon ORDER BY time))
SELECT lat, lon, total, time AS start FROM t WHERE span = INTERVAL 21 HOUR
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY total DESC, time) = 1
"""

REQUEST_PARTITIONS_SQL = f"""
WITH k AS (SELECT DISTINCT strftime(time, '%Y-%m-%d') AS key FROM ({STATION_STORE_CELLS_SQL})),
w AS (SELECT request_id, strftime("at", '%Y-%m-%d') AS want FROM point_requests WHERE "at" IS NOT NULL)
SELECT request_id, want, (SELECT max(key) FROM k WHERE key <= want) AS pad,
       (SELECT min(key) FROM k WHERE key >= want) AS backfill
FROM w
"""

# A mark is the ten-minute bucket of the time moved by five minutes.
ALIGNED_REPORTS_SQL = f"""
WITH m AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, time + INTERVAL 5 MINUTE) AS mark FROM ({STATION_STORE_CELLS_SQL}))
SELECT mark AS time, station, level, time AS report_time, air_temperature, relative_humidity, air_pressure, wind_speed,
       precipitation
FROM m QUALIFY row_number() OVER (PARTITION BY mark, station, level ORDER BY abs(epoch_us(time) - epoch_us(mark)), time DESC) = 1
"""

TRAILING_WEEKS_SQL = f"""
WITH c AS (SELECT time::DATE AS day, * FROM ({STATION_STORE_CELLS_SQL})),
k AS (SELECT DISTINCT "time"::DATE AS goal FROM c)
SELECT strftime(goal, '%Y-%m-%d') AS partition_key, station, level, count(DISTINCT day) AS days, count(*) AS reports,
       avg(air_temperature) AS temperature_mean, sum(precipitation) AS precipitation_total
FROM k JOIN c ON day BETWEEN goal - 6 AND goal GROUP BY ALL
"""

GRID_OVERVIEWS_SQL = GRID_CELLS_CTE + """
, y AS (SELECT lat, row_number() OVER (ORDER BY lat DESC) - 1 AS i FROM (SELECT DISTINCT lat FROM g)),
x AS (SELECT lon, row_number() OVER (ORDER BY lon) - 1 AS j FROM (SELECT DISTINCT lon FROM g)),
n AS (SELECT greatest((SELECT count(*) FROM y), (SELECT count(*) FROM x)) AS size),
k AS (SELECT k::INTEGER AS level, (1::BIGINT << k)::BIGINT AS step FROM range(1, 40) r(k), n WHERE k = 1 OR (1::BIGINT << (k - 1)) < size),
b AS (SELECT level, step, time, i // step AS bi, j // step AS bj, avg(t2m) AS t2m, avg(tp::DOUBLE) AS tp
      FROM g JOIN y USING (lat) JOIN x USING (lon) CROSS JOIN k GROUP BY ALL)
SELECT level, time, y.lat, x.lon, t2m, tp FROM b JOIN y ON i = bi * step JOIN x ON j = bj * step
WHERE t2m IS NOT NULL OR tp IS NOT NULL
"""

"""Reference SQL for the station jobs, for DuckDB over the raw tables registered as views
under their names. Each constant states what its job returns, without any store."""

# Cells of station_obs: quarantine, latest message per cell, decoded values; ``stored``
# keeps cells with a value, as a store returns them.
STATION_CELLS_CTE = """
WITH kept AS (
  SELECT * FROM observations
  WHERE time IS NOT NULL AND station_id IS NOT NULL AND level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY time, station_id, level
                             ORDER BY received_at DESC, obs_id DESC) = 1),
cells AS (
  SELECT time, station_id AS station, level,
         CAST(CASE WHEN air_temperature = -32768 THEN NULL
                   ELSE air_temperature * 0.0625 + 200 END AS DOUBLE) AS air_temperature,
         CAST(CASE WHEN relative_humidity = -1 THEN NULL
                   ELSE relative_humidity * 0.5 END AS DOUBLE) AS relative_humidity,
         CASE WHEN isnan(air_pressure) THEN NULL ELSE air_pressure END AS air_pressure,
         CASE WHEN lower(CAST(wind_speed AS VARCHAR)) = 'nan' THEN NULL ELSE wind_speed END AS wind_speed,
         CASE WHEN precipitation = -999 OR isnan(precipitation) THEN NULL
              ELSE precipitation END AS precipitation,
         qc
  FROM kept),
stored AS (
  SELECT * FROM cells
  WHERE air_temperature IS NOT NULL OR relative_humidity IS NOT NULL
     OR air_pressure IS NOT NULL OR wind_speed IS NOT NULL OR precipitation IS NOT NULL)
"""

VARS = "air_temperature, relative_humidity, air_pressure, wind_speed, precipitation"

STATION_STORE_CELLS_SQL = STATION_CELLS_CTE + f"""
SELECT time, station, level, {VARS} FROM stored
"""

STATION_TENTH_MAST_SQL = STATION_CELLS_CTE + f"""
SELECT time, level, station, {VARS} FROM stored WHERE station = 10
"""

STATION_MAST_DAY_SQL = STATION_CELLS_CTE + f"""
SELECT time, level, station, {VARS} FROM stored
WHERE station = 10 AND time >= TIMESTAMP '2024-01-20' AND time < TIMESTAMP '2024-01-21'
"""

STATION_LEVEL_LIST_SQL = STATION_CELLS_CTE + f"""
SELECT p.pick, s.time, s.station, s.level, {", ".join("s." + v for v in VARS.split(", "))}
FROM stored s JOIN (VALUES (0, '10m'), (1, '2m'), (2, '10m')) p(pick, level)
  ON s.level = p.level
"""

STATION_HALF_DAY_SQL = STATION_CELLS_CTE + f"""
SELECT time, station, level, {VARS} FROM stored
WHERE time BETWEEN TIMESTAMP '2024-01-10 06:00:00' AND TIMESTAMP '2024-01-10 18:00:00'
"""

STATION_MAST_NETWORK_SQL = STATION_CELLS_CTE + f"""
SELECT time, station, level, {VARS} FROM stored
WHERE station IN (SELECT station_id FROM stations WHERE network = 'mast')
"""

STATION_PRUNED_WINDOW_SQL = STATION_CELLS_CTE + f"""
SELECT time, station, level, {VARS} FROM stored
WHERE station IN (10, 20)
  AND time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-03 23:59:59.9'
"""

STATION_WINDOW_NEAREST_SQL = STATION_CELLS_CTE + f"""
, matched AS (
  SELECT want, station
  FROM (VALUES (14), (35), (99999)) q(want) CROSS JOIN (SELECT DISTINCT station FROM cells)
  QUALIFY row_number() OVER (PARTITION BY want ORDER BY abs(station - want), station DESC) = 1)
SELECT s.time, s.station, s.level, {", ".join("s." + v for v in VARS.split(", "))}
FROM stored s JOIN matched m ON s.station = m.station
WHERE s.time BETWEEN TIMESTAMP '2024-01-08 00:00:00' AND TIMESTAMP '2024-01-14 00:00:00'
"""

STATION_CORRECTION_POINTS_SQL = STATION_CELLS_CTE + f"""
SELECT c.correction_id, c.time, c.station_id AS station, c.level,
       {", ".join("s." + v for v in VARS.split(", "))}
FROM corrections c
LEFT JOIN cells s ON s.time = c.time AND s.station = c.station_id AND s.level = c.level
WHERE c.time IN (SELECT time FROM cells) AND c.station_id IN (SELECT station FROM cells)
  AND c.level IN (SELECT level FROM cells)
"""

STATION_NEAREST_TIME_SQL = STATION_CELLS_CTE + """
, ax AS (SELECT DISTINCT time FROM cells),
r AS (SELECT request_id, "at" AS want FROM point_requests WHERE "at" IS NOT NULL),
lo AS (SELECT r.request_id, r.want, a.time AS lo FROM r ASOF LEFT JOIN ax a ON r.want >= a.time),
hi AS (SELECT r.request_id, a.time AS hi FROM r ASOF LEFT JOIN ax a ON r.want <= a.time)
SELECT request_id, want,
       CASE WHEN hi IS NULL THEN lo WHEN lo IS NULL THEN hi
            WHEN want - lo < hi - want THEN lo ELSE hi END AS time
FROM lo JOIN hi USING (request_id)
"""

OBSERVATIONS_DECODED_SQL = """
SELECT obs_id,
       CAST(CASE WHEN air_temperature = -32768 THEN NULL
                 ELSE air_temperature * 0.0625 + 200 END AS DOUBLE) AS air_temperature,
       CAST(CASE WHEN relative_humidity = -1 THEN NULL
                 ELSE relative_humidity * 0.5 END AS DOUBLE) AS relative_humidity,
       CASE WHEN isnan(air_pressure) THEN NULL ELSE air_pressure END AS air_pressure,
       CASE WHEN precipitation = -999 OR isnan(precipitation) THEN NULL
            ELSE precipitation END AS precipitation
FROM observations
"""

OBSERVATIONS_REJECTED_SQL = """
WITH ranked AS (
  SELECT obs_id, received_at,
         row_number() OVER w AS rn, first_value(obs_id) OVER w AS kept_id
  FROM observations
  WHERE time IS NOT NULL AND station_id IS NOT NULL AND level IS NOT NULL
  WINDOW w AS (PARTITION BY time, station_id, level ORDER BY received_at DESC, obs_id DESC))
SELECT obs_id, 'null_label' AS reason, received_at FROM observations
WHERE time IS NULL OR station_id IS NULL OR level IS NULL
UNION ALL
SELECT obs_id, CASE WHEN obs_id = kept_id THEN 'repeat' ELSE 'superseded' END, received_at
FROM ranked WHERE rn > 1
"""

STATION_COORDINATES_SQL = STATION_CELLS_CTE + """
SELECT a.station, s.name, s.lat, s.lon, s.network
FROM (SELECT DISTINCT station FROM cells) a LEFT JOIN stations s ON s.station_id = a.station
"""

_KNOWN = ("'air_temperature', 'relative_humidity', 'air_pressure', 'wind_speed', "
          "'precipitation'")

CORRECTION_WINNERS_CTE = STATION_CELLS_CTE + f"""
, applicable AS (
  SELECT * FROM corrections
  WHERE variable IN ({_KNOWN}) AND time IN (SELECT time FROM cells)
    AND station_id IN (SELECT station FROM cells) AND level IN (SELECT level FROM cells)),
win AS (
  SELECT * FROM applicable
  QUALIFY row_number() OVER (PARTITION BY time, station_id, level, variable
                             ORDER BY issued_at DESC, correction_id DESC) = 1)
"""

STATION_CORRECTED_CELLS_SQL = CORRECTION_WINNERS_CTE + """
SELECT w.time, w.station_id AS station, w.level, w.variable,
       CASE w.variable WHEN 'air_temperature' THEN s.air_temperature
                       WHEN 'relative_humidity' THEN s.relative_humidity
                       WHEN 'air_pressure' THEN s.air_pressure
                       WHEN 'wind_speed' THEN CAST(s.wind_speed AS DOUBLE)
                       ELSE s.precipitation END AS old_value,
       CASE WHEN isnan(w.value) THEN NULL
            WHEN w.variable = 'wind_speed' THEN CAST(CAST(w.value AS FLOAT) AS DOUBLE)
            ELSE w.value END AS new_value,
       w.correction_id
FROM win w LEFT JOIN cells s ON s.time = w.time AND s.station = w.station_id AND s.level = w.level
"""

STATION_CORRECTION_WINNERS_SQL = CORRECTION_WINNERS_CTE + """
SELECT w.time, w.station_id AS station, w.level, w.variable,
       CASE WHEN isnan(w.value) THEN NULL
            WHEN w.variable = 'wind_speed' THEN CAST(CAST(w.value AS FLOAT) AS DOUBLE)
            ELSE w.value END AS new_value,
       w.correction_id
FROM win w
"""

CORRECTIONS_REJECTED_SQL = STATION_CELLS_CTE + f"""
SELECT correction_id,
       CASE WHEN variable NOT IN ({_KNOWN}) THEN 'unknown_variable'
            ELSE 'label_not_found' END AS reason
FROM corrections
WHERE variable NOT IN ({_KNOWN}) OR time NOT IN (SELECT time FROM cells)
   OR station_id NOT IN (SELECT station FROM cells) OR level NOT IN (SELECT level FROM cells)
"""

STATION_QC_FLAGS_SQL = STATION_CELLS_CTE + """
SELECT time, station, level, qc FROM cells WHERE qc IS NOT NULL
"""

STATION_REQUESTS_ASOF_SQL = STATION_CELLS_CTE + f"""
, r AS (
  SELECT request_id, station_id, level, "at" FROM point_requests
  WHERE station_id IN (SELECT station FROM cells) AND level IN (SELECT level FROM cells)
    AND "at" IS NOT NULL),
t AS (SELECT r.*, a.time FROM r ASOF JOIN (SELECT DISTINCT time FROM cells) a ON r."at" >= a.time)
SELECT t.request_id, t.time, t.station_id AS station, t.level,
       {", ".join("s." + v for v in VARS.split(", "))}
FROM t LEFT JOIN cells s ON s.time = t.time AND s.station = t.station_id AND s.level = t.level
"""

STATION_LAST_REPORTS_SQL = STATION_CELLS_CTE + f"""
SELECT r.request_id, s.time, s.station, s.level, {", ".join("s." + v for v in VARS.split(", "))}
FROM point_requests r ASOF JOIN stored s
  ON r.station_id = s.station AND r.level = s.level AND r."at" >= s.time
"""

# Surface cells as (time, lat, lon, t2m), and each station's nearest of their labels.
STATION_GRID_ERRORS_SQL = STATION_CELLS_CTE + """
, g AS (SELECT TIMESTAMP '2024-01-01' + to_hours(time) AS time, lat, lon,
               CASE WHEN t2m <> -32767 THEN t2m * 0.015625 + 250 END AS t2m FROM grid_cells),
la AS (SELECT station_id, g.lat FROM stations s CROSS JOIN (SELECT DISTINCT lat FROM g) g
       WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY abs(g.lat - s.lat), g.lat DESC) = 1),
lo AS (SELECT station_id, g.lon FROM stations s CROSS JOIN (SELECT DISTINCT lon FROM g) g
       WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY abs(g.lon - s.lon), g.lon DESC) = 1),
ti AS (SELECT r.time AS report, g.time FROM (SELECT DISTINCT time FROM stored) r
       CROSS JOIN (SELECT DISTINCT time FROM g) g
       QUALIFY row_number() OVER (PARTITION BY r.time
                                  ORDER BY abs(epoch_us(g.time) - epoch_us(r.time)), g.time DESC) = 1)
SELECT s.station, count(*) AS reports, avg(g.t2m - s.air_temperature) AS bias,
       sqrt(avg((g.t2m - s.air_temperature) ** 2)) AS rmse
FROM stored s JOIN la ON la.station_id = s.station JOIN lo ON lo.station_id = s.station
JOIN ti ON ti.report = s.time JOIN g ON g.time = ti.time AND g.lat = la.lat AND g.lon = lo.lon
WHERE s.level = '2m' AND s.air_temperature IS NOT NULL AND g.t2m IS NOT NULL
GROUP BY s.station
"""

STATION_PARTITION_TOTALS_SQL = STATION_CELLS_CTE + """
SELECT strftime(time, '%Y-%m-%d') AS partition_key,
       count(*) FILTER (WHERE air_temperature IS NOT NULL OR relative_humidity IS NOT NULL
         OR air_pressure IS NOT NULL OR wind_speed IS NOT NULL OR precipitation IS NOT NULL) AS cells,
       sum(air_temperature) AS temperature_sum
FROM cells GROUP BY ALL
"""

STATION_PARTITION_CELLS_SQL = STATION_CELLS_CTE + f"""
SELECT strftime(time, '%Y-%m-%d') AS partition_key, time, station, level, {VARS} FROM stored
"""

STATION_REQUESTED_PARTITIONS_SQL = STATION_CELLS_CTE + f"""
SELECT strftime(time, '%Y-%m-%d') AS partition_key, time, station, level, {VARS} FROM stored
WHERE strftime(time, '%Y-%m-%d') IN ('2024-01-05', '2024-01-06', '2024-01-07', '2024-01-08',
                                     '2024-01-09', '2024-01-10', '2024-01-11', '2024-02-01')
"""

STATION_PARTITIONS_AFTER_REBUILD_SQL = f"""
WITH labelled AS (
  SELECT * FROM observations
  WHERE time IS NOT NULL AND station_id IS NOT NULL AND level IS NOT NULL),
early AS (
  SELECT * FROM labelled WHERE received_at < TIMESTAMP '2024-01-16'
  QUALIFY row_number() OVER (PARTITION BY time, station_id, level
                             ORDER BY received_at DESC, obs_id DESC) = 1),
latest AS (
  SELECT * FROM labelled
  QUALIFY row_number() OVER (PARTITION BY time, station_id, level
                             ORDER BY received_at DESC, obs_id DESC) = 1),
mixed AS (
  SELECT * FROM early WHERE strftime(time, '%Y-%m-%d') <> '2024-01-15'
  UNION ALL
  SELECT * FROM latest WHERE strftime(time, '%Y-%m-%d') = '2024-01-15'),
decoded AS (
  SELECT time, station_id AS station, level,
         CAST(CASE WHEN air_temperature = -32768 THEN NULL
                   ELSE air_temperature * 0.0625 + 200 END AS DOUBLE) AS air_temperature,
         CAST(CASE WHEN relative_humidity = -1 THEN NULL
                   ELSE relative_humidity * 0.5 END AS DOUBLE) AS relative_humidity,
         CASE WHEN isnan(air_pressure) THEN NULL ELSE air_pressure END AS air_pressure,
         CASE WHEN lower(CAST(wind_speed AS VARCHAR)) = 'nan' THEN NULL ELSE wind_speed END AS wind_speed,
         CASE WHEN precipitation = -999 OR isnan(precipitation) THEN NULL
              ELSE precipitation END AS precipitation
  FROM mixed)
SELECT strftime(time, '%Y-%m-%d') AS partition_key, time, station, level, {VARS}
FROM decoded
WHERE air_temperature IS NOT NULL OR relative_humidity IS NOT NULL
   OR air_pressure IS NOT NULL OR wind_speed IS NOT NULL OR precipitation IS NOT NULL
"""

STATION_LATEST_PROFILES_SQL = STATION_CELLS_CTE + f"""
SELECT station, level, time, {VARS} FROM stored
QUALIFY row_number() OVER (PARTITION BY station, level ORDER BY time DESC) = 1
"""

NO_ROWS_WITH_PICK_SQL = STATION_CELLS_CTE + f"""
SELECT CAST(NULL AS INTEGER) AS pick, time, station, level, {VARS} FROM stored WHERE false
"""

"""Reference SQL for the grid jobs, for DuckDB over the raw tables registered as views
under their names. Each constant states what its job returns, without any store."""

# Decoded grid cells; ``stored`` keeps cells with a value, as a store returns them.
GRID_CELLS_CTE = """
WITH g AS (
  SELECT TIMESTAMP '2024-01-01 00:00:00' + to_hours(CAST(time AS BIGINT)) AS time, lat, lon,
         CAST(CASE WHEN t2m = -32767 THEN NULL ELSE t2m * 0.015625 + 250 END AS DOUBLE) AS t2m,
         CASE WHEN lower(CAST(tp AS VARCHAR)) = 'nan' THEN NULL ELSE tp END AS tp,
         CAST(CASE WHEN snow_age = -1 THEN NULL ELSE snow_age END AS SMALLINT) AS snow_age
  FROM grid_cells),
stored AS (
  SELECT * FROM g WHERE t2m IS NOT NULL OR tp IS NOT NULL OR snow_age IS NOT NULL),
axes AS (
  SELECT * FROM (SELECT DISTINCT time FROM g) CROSS JOIN (SELECT DISTINCT lat FROM g)
  CROSS JOIN (SELECT DISTINCT lon FROM g))
"""

GRID_STORE_CELLS_SQL = GRID_CELLS_CTE + """
SELECT time, lat, lon, t2m, tp, snow_age FROM stored
"""

GRID_TIME_BLOCKS_SQL = GRID_CELLS_CTE + """
, tb AS (SELECT time, CAST((row_number() OVER (ORDER BY time) - 1) // 8 AS INTEGER) AS time_block
         FROM (SELECT DISTINCT time FROM g))
SELECT s.time, s.lat, s.lon, s.t2m, s.tp, s.snow_age, tb.time_block
FROM stored s JOIN tb USING (time)
"""

GRID_NEAREST_LISTS_SQL = GRID_CELLS_CTE + """
, la AS (
  SELECT pick AS lat_pick, lat FROM (VALUES (0, 60.1), (1, 75.0), (2, 89.99), (3, 75.01)) w(pick, want)
  CROSS JOIN (SELECT DISTINCT lat FROM g)
  QUALIFY row_number() OVER (PARTITION BY pick ORDER BY abs(lat - want), lat DESC) = 1),
lo AS (
  SELECT pick AS lon_pick, lon FROM (VALUES (0, -178.3), (1, -176.0), (2, 0.0)) w(pick, want)
  CROSS JOIN (SELECT DISTINCT lon FROM g)
  QUALIFY row_number() OVER (PARTITION BY pick ORDER BY abs(lon - want), lon DESC) = 1)
SELECT CAST(la.lat_pick AS INTEGER) AS lat_pick, CAST(lo.lon_pick AS INTEGER) AS lon_pick,
       s.time, s.lat, s.lon, s.t2m, s.tp, s.snow_age
FROM la CROSS JOIN lo JOIN stored s ON s.lat = la.lat AND s.lon = lo.lon
"""

GRID_FIRST_TEN_DAYS_SQL = GRID_CELLS_CTE + """
SELECT time, lat, lon, t2m, tp, snow_age FROM stored WHERE time < TIMESTAMP '2024-01-11'
"""

GRID_BEFORE_MID_MONTH_SQL = GRID_CELLS_CTE + """
SELECT time, lat, lon, t2m, tp, snow_age FROM stored WHERE time < TIMESTAMP '2024-01-16'
"""

GRID_ZERO_FILLED_TP_WITH_WET_SQL = GRID_CELLS_CTE + """
SELECT a.time, a.lat, a.lon, g.t2m, CAST(coalesce(g.tp, 0) AS FLOAT) AS tp, g.snow_age,
       coalesce(g.tp, 0) > 0 AS wet
FROM axes a LEFT JOIN g USING (time, lat, lon)
"""

GRID_ZERO_FILLED_TP_SQL = GRID_CELLS_CTE + """
SELECT a.time, a.lat, a.lon, g.t2m, CAST(coalesce(g.tp, 0) AS FLOAT) AS tp, g.snow_age
FROM axes a LEFT JOIN g USING (time, lat, lon)
"""

GRID_T2M_ARRAY_SQL = GRID_CELLS_CTE + """
SELECT time, lat, lon, t2m FROM g WHERE t2m IS NOT NULL
"""

GRID_DENSE_SQL = GRID_CELLS_CTE + """
SELECT a.time, a.lat, a.lon, g.t2m, g.tp, g.snow_age FROM axes a LEFT JOIN g USING (time, lat, lon)
"""

GRID_HOLES_SQL = """
SELECT t.time, la.lat, lo.lon
FROM (SELECT DISTINCT time FROM grid_cells) t CROSS JOIN (SELECT DISTINCT lat FROM grid_cells) la
CROSS JOIN (SELECT DISTINCT lon FROM grid_cells) lo
WHERE NOT EXISTS (SELECT 1 FROM grid_cells c
                  WHERE c.time = t.time AND c.lat = la.lat AND c.lon = lo.lon)
"""


def _lookup(column: str, want: str, out: str, condition: str) -> str:
    """Requests matched by one ASOF condition on one axis."""
    return GRID_CELLS_CTE + f"""
, ax AS (SELECT DISTINCT {column} AS label FROM g),
r AS (SELECT request_id, {want} AS want FROM point_requests WHERE {want} IS NOT NULL)
SELECT r.request_id, r.want, ax.label AS {out} FROM r ASOF LEFT JOIN ax ON {condition}
"""


# On the north-to-south latitude axis pad takes the smallest label at or above the want.
GRID_LAT_PAD_SQL = _lookup("lat", "lat", "lat", "r.want <= ax.label")
GRID_LAT_BACKFILL_SQL = _lookup("lat", "lat", "lat", "r.want >= ax.label")
GRID_TIME_BACKFILL_SQL = _lookup("time", '"at"', "time", "r.want <= ax.label")


def _nearest(column: str) -> str:
    return GRID_CELLS_CTE + f"""
, ax AS (SELECT DISTINCT {column} AS label FROM g),
r AS (SELECT request_id, {column} AS want FROM point_requests WHERE {column} IS NOT NULL)
SELECT request_id, want, label AS {column} FROM r CROSS JOIN ax
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(label - want), label DESC) = 1
"""


GRID_LON_NEAREST_SQL = _nearest("lon")
GRID_LAT_NEAREST_SQL = _nearest("lat")

GRID_LAT_BAND_SQL = GRID_CELLS_CTE + """
SELECT 1 AS pick, time, lat, lon, t2m, tp, snow_age FROM stored WHERE lat BETWEEN 89.3 AND 89.9
"""

GRID_FIRST_DAY_REVERSED_SQL = GRID_CELLS_CTE + """
, ax AS (SELECT time, CAST(row_number() OVER (ORDER BY time DESC) - 1 AS INTEGER) AS pos
         FROM (SELECT DISTINCT time FROM g)
         WHERE time BETWEEN TIMESTAMP '2024-01-01 00:00' AND TIMESTAMP '2024-01-02 00:00')
SELECT ax.pos, s.time, s.lat, s.lon, s.t2m, s.tp, s.snow_age FROM stored s JOIN ax USING (time)
"""

GRID_EVERY_FOURTH_STEP_SQL = GRID_CELLS_CTE + """
, ax AS (SELECT time, row_number() OVER (ORDER BY time) - 1 AS pos
         FROM (SELECT DISTINCT time FROM g)
         WHERE time BETWEEN TIMESTAMP '2024-01-03 00:00' AND TIMESTAMP '2024-01-09 00:00')
SELECT s.time, s.lat, s.lon, s.t2m, s.tp, s.snow_age
FROM stored s JOIN ax USING (time) WHERE ax.pos % 4 = 0
"""

GRID_DAY_AND_RANGE_SQL = GRID_CELLS_CTE + """
SELECT 'A' AS sel, time, lat, lon, t2m, tp, snow_age FROM stored
WHERE time >= TIMESTAMP '2024-01-15' AND time < TIMESTAMP '2024-01-16'
UNION ALL
SELECT 'B', time, lat, lon, t2m, tp, snow_age FROM stored
WHERE time >= TIMESTAMP '2024-01-02' AND time < TIMESTAMP '2024-01-04'
"""

GRID_BOX_SQL = GRID_CELLS_CTE + """
SELECT time, lat, lon, t2m, tp, snow_age FROM stored
WHERE time >= TIMESTAMP '2024-01-05' AND time < TIMESTAMP '2024-01-07'
  AND lat BETWEEN 85.0 AND 89.0 AND lon IN (-179.875, -178.875)
"""

GRID_NEAREST_STEP_SQL = GRID_CELLS_CTE + """
, step AS (
  SELECT time FROM (SELECT DISTINCT time FROM g)
  ORDER BY abs(epoch(time) - epoch(TIMESTAMP '2024-01-15 04:30')), time DESC LIMIT 1)
SELECT s.time, s.lat, s.lon, s.t2m, s.tp, s.snow_age FROM stored s JOIN step USING (time)
"""

GRID_NO_ROWS_SQL = GRID_CELLS_CTE + """
SELECT time, lat, lon, t2m, tp, snow_age FROM stored WHERE false
"""

GRID_TIME_DECODED_SQL = """
SELECT CAST(time AS BIGINT) AS hours,
       TIMESTAMP '2024-01-01 00:00:00' + to_hours(CAST(time AS BIGINT)) AS time,
       CAST(max(CASE WHEN snow_age = -1 THEN NULL ELSE snow_age END) AS SMALLINT) AS max_snow_age
FROM grid_cells GROUP BY time
"""

GRID_STORED_TYPES_SQL = """
SELECT variable,
       CASE WHEN scale_factor IS NOT NULL OR add_offset IS NOT NULL THEN 'float64'
            ELSE dtype END AS dtype,
       false AS packed, units
FROM variable_specs WHERE dataset = 'grid_surface' AND role = 'data'
"""

GRID_BLOCK_LAYOUT_SQL = """
WITH tp AS (SELECT time, (row_number() OVER (ORDER BY time) - 1) // 8 AS tc
            FROM (SELECT DISTINCT time FROM grid_cells)),
lp AS (SELECT lon, (row_number() OVER (ORDER BY lon) - 1) // 5 AS lc
       FROM (SELECT DISTINCT lon FROM grid_cells)),
blocks AS (SELECT * FROM (SELECT DISTINCT tc FROM tp) CROSS JOIN (SELECT DISTINCT lc FROM lp)),
agg AS (
  SELECT tc, lc, count(*) AS n,
         sum(CASE WHEN t2m = -32767 THEN NULL ELSE CAST(t2m * 0.015625 + 250 AS DOUBLE) END) AS s
  FROM grid_cells JOIN tp USING (time) JOIN lp USING (lon) GROUP BY tc, lc)
SELECT CAST(tc AS INTEGER) AS time_chunk, 0 AS lat_chunk, CAST(lc AS INTEGER) AS lon_chunk,
       coalesce(n, 0) AS n_cells, s AS t2m_sum
FROM blocks LEFT JOIN agg USING (tc, lc)
"""

GRID_AT_STATIONS_SQL = GRID_CELLS_CTE + """
, st AS (SELECT station_id, lat AS want_lat, lon AS want_lon FROM stations
         WHERE lat IS NOT NULL AND lon IS NOT NULL),
pl AS (SELECT station_id, lat FROM st CROSS JOIN (SELECT DISTINCT lat FROM g)
       QUALIFY row_number() OVER (PARTITION BY station_id
                                  ORDER BY abs(lat - want_lat), lat DESC) = 1),
pn AS (SELECT station_id, lon FROM st CROSS JOIN (SELECT DISTINCT lon FROM g)
       QUALIFY row_number() OVER (PARTITION BY station_id
                                  ORDER BY abs(lon - want_lon), lon DESC) = 1)
SELECT pl.station_id, t.time, pl.lat AS grid_lat, pn.lon AS grid_lon, g.t2m, g.tp, g.snow_age
FROM pl JOIN pn USING (station_id) CROSS JOIN (SELECT DISTINCT time FROM g) t
LEFT JOIN g ON g.time = t.time AND g.lat = pl.lat AND g.lon = pn.lon
"""

GRID_REQUEST_ANSWERS_SQL = GRID_CELLS_CTE + """
, r AS (SELECT request_id, "at", lat AS want_lat, lon AS want_lon FROM point_requests
        WHERE "at" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
rt AS (SELECT r.*, t.time FROM r ASOF JOIN (SELECT DISTINCT time FROM g) t ON r."at" >= t.time),
pl AS (SELECT request_id, lat FROM r CROSS JOIN (SELECT DISTINCT lat FROM g)
       QUALIFY row_number() OVER (PARTITION BY request_id
                                  ORDER BY abs(lat - want_lat), lat DESC) = 1),
pn AS (SELECT request_id, lon FROM r CROSS JOIN (SELECT DISTINCT lon FROM g)
       QUALIFY row_number() OVER (PARTITION BY request_id
                                  ORDER BY abs(lon - want_lon), lon DESC) = 1)
SELECT rt.request_id, rt.time, pl.lat, pn.lon, g.t2m, g.tp, g.snow_age
FROM rt JOIN pl USING (request_id) JOIN pn USING (request_id)
LEFT JOIN g ON g.time = rt.time AND g.lat = pl.lat AND g.lon = pn.lon
"""

GRID_NEAREST_TIME_ANSWERS_SQL = GRID_CELLS_CTE + """
, r AS (SELECT request_id, "at", lat AS want_lat, lon AS want_lon FROM point_requests
        WHERE "at" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
rt AS (SELECT r.*, t.time FROM r CROSS JOIN (SELECT DISTINCT time FROM g) t
       QUALIFY row_number() OVER (PARTITION BY request_id
                                  ORDER BY abs(epoch_us(time) - epoch_us("at")), time DESC) = 1),
pl AS (SELECT request_id, lat FROM r CROSS JOIN (SELECT DISTINCT lat FROM g)
       QUALIFY row_number() OVER (PARTITION BY request_id
                                  ORDER BY abs(lat - want_lat), lat DESC) = 1),
pn AS (SELECT request_id, lon FROM r CROSS JOIN (SELECT DISTINCT lon FROM g)
       QUALIFY row_number() OVER (PARTITION BY request_id
                                  ORDER BY abs(lon - want_lon), lon DESC) = 1)
SELECT rt.request_id, rt.time, pl.lat, pn.lon, g.t2m, g.tp, g.snow_age
FROM rt JOIN pl USING (request_id) JOIN pn USING (request_id)
LEFT JOIN g ON g.time = rt.time AND g.lat = pl.lat AND g.lon = pn.lon
"""

GRID_DAILY_PARTITIONS_SQL = GRID_CELLS_CTE + """
SELECT strftime(time, '%Y-%m-%d') AS partition_key, time, lat, lon, t2m, tp, snow_age
FROM stored
"""

GRID_SHAPE_SUMMARY_SQL = GRID_CELLS_CTE + """
, n AS (SELECT count(DISTINCT time) AS nt, count(DISTINCT lat) AS na, count(DISTINCT lon) AS no
        FROM g)
SELECT v.variable, ['time', 'lat', 'lon'] AS dims, [nt, na, no] AS shape,
       [nt, na, no] AS chunks,
       CASE WHEN v.scale_factor IS NOT NULL OR v.add_offset IS NOT NULL THEN 'float64'
            ELSE v.dtype END AS dtype, v.units
FROM variable_specs v CROSS JOIN n WHERE v.dataset = 'grid_surface' AND v.role = 'data'
"""

CONTRACT_NAMES_SQL = """
SELECT contract_id,
       CASE WHEN length(key) > 0 THEN 'key' WHEN length(title) > 0 THEN 'title'
            ELSE 'generated' END AS named_by,
       CASE WHEN length(key) > 0 THEN key WHEN length(title) > 0 THEN title
            ELSE 'contract_' || substr(sha256(schema_json), 1, 12) END AS name
FROM dataset_contracts
"""

CELL_TABLE_CHECK_SQL = """
WITH o AS (
  SELECT 'observations' AS "table", count(*) AS rows,
         count(*) FILTER (WHERE time IS NULL OR station_id IS NULL OR level IS NULL) AS null_key_rows,
         count(DISTINCT time) * count(DISTINCT station_id) * count(DISTINCT level) AS cells
  FROM observations),
ok AS (SELECT time, station_id, level, count(*) AS n FROM observations
       WHERE time IS NOT NULL AND station_id IS NOT NULL AND level IS NOT NULL GROUP BY ALL),
g AS (
  SELECT 'grid_cells' AS "table", count(*) AS rows,
         count(*) FILTER (WHERE time IS NULL OR lat IS NULL OR lon IS NULL) AS null_key_rows,
         count(DISTINCT time) * count(DISTINCT lat) * count(DISTINCT lon) AS cells
  FROM grid_cells),
gk AS (SELECT time, lat, lon, count(*) AS n FROM grid_cells
       WHERE time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
SELECT "table", rows, null_key_rows, (SELECT count(*) FILTER (WHERE n > 1) FROM ok) AS repeated_keys,
       cells, cells - (SELECT count(*) FROM ok) AS holes,
       null_key_rows = 0 AND (SELECT count(*) FILTER (WHERE n > 1) FROM ok) = 0 AS is_grid
FROM o
UNION ALL
SELECT "table", rows, null_key_rows, (SELECT count(*) FILTER (WHERE n > 1) FROM gk),
       cells, cells - (SELECT count(*) FROM gk),
       null_key_rows = 0 AND (SELECT count(*) FILTER (WHERE n > 1) FROM gk) = 0
FROM g
"""

GUARDED_WRITE_SQL = GRID_CELLS_CTE + """
SELECT 'Surface grid' AS contract, true AS success, true AS written, count(*) AS cells
FROM stored
"""

# Chunks of 31 time labels and one chunk over all places; the axis ends before the month does.
GRID_MONTH_READ_SQL = GRID_CELLS_CTE + """
, t AS (SELECT time, (row_number() OVER (ORDER BY time) - 1) // 31 AS chunk, time >= TIMESTAMP '2024-01-16' AND time < TIMESTAMP '2024-02-16' AS wanted
        FROM (SELECT DISTINCT time FROM g)),
v AS (SELECT time, unnest(['t2m', 'tp', 'snow_age']) AS variable, unnest([t2m IS NOT NULL, tp IS NOT NULL, snow_age IS NOT NULL]) AS there FROM g)
SELECT variable, (SELECT count(DISTINCT chunk) FROM t) AS n_chunks, (SELECT count(DISTINCT chunk) FROM t WHERE wanted) AS opened,
       count(*) FILTER (there AND wanted) AS cells
FROM v JOIN t USING (time) GROUP BY variable
"""

"""Plain SQL statements of what several jobs compute.

They are written for DuckDB over the stored tables registered as views
under their table names, and serve as independent checks of the Spark
jobs: the tests run both and compare.  They state results, not plans:
no segmenting, no halos, just the textbook window or aggregate.
"""

# Pieces shared by several statements, as CTE text.
_SELECTION = """
firsts AS (
  SELECT site_id, clean_sensor_name AS name, min(bucket_15min) AS fb
  FROM climate_mart GROUP BY 1, 2),
tsel AS (
  SELECT site_id, arg_min(name, (fb, name)) AS temp_sensor
  FROM firsts WHERE contains(lower(name), 'temperatur') GROUP BY 1),
hsel AS (
  SELECT site_id, arg_min(name, (fb, name)) AS hum_sensor
  FROM firsts WHERE contains(lower(name), 'feuchtigkeit') GROUP BY 1),
sel AS (SELECT site_id, temp_sensor, hum_sensor FROM tsel JOIN hsel USING (site_id))"""

_SERIES = """
valid AS (
  SELECT *, CASE WHEN end_epoch > start_epoch THEN CAST(ceil((end_epoch - start_epoch) / 900.0) AS BIGINT) ELSE 0 END AS n
  FROM weather_responses),
wrows AS (
  SELECT fetch_id, latitude, longitude, fetched_at, i,
         CAST(to_timestamp(start_epoch + 900 * i) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
         CAST(temperature_2m[i + 1] AS DOUBLE) AS t,
         CAST(relative_humidity_2m[i + 1] AS DOUBLE) AS rh,
         CAST(direct_radiation[i + 1] AS DOUBLE) AS rad
  FROM (SELECT *, unnest(range(n)) AS i FROM valid
        WHERE len(temperature_2m) = n AND len(relative_humidity_2m) = n AND len(direct_radiation) = n)),
wclean AS (
  SELECT fetch_id, latitude, longitude, fetched_at, ts,
         CASE WHEN isnan(t) THEN NULL ELSE t END AS outdoor_temp,
         CASE WHEN isnan(rh) THEN NULL ELSE rh END AS outdoor_humidity,
         CASE WHEN isnan(rad) THEN NULL ELSE rad END AS solar_radiation
  FROM wrows),
wseries AS (
  SELECT latitude, longitude, ts, w.outdoor_temp, w.outdoor_humidity, w.solar_radiation, w.fetch_id
  FROM (SELECT latitude, longitude, ts,
               arg_max({'outdoor_temp': outdoor_temp, 'outdoor_humidity': outdoor_humidity,
                        'solar_radiation': solar_radiation, 'fetch_id': fetch_id},
                       (fetched_at, fetch_id)) AS w
        FROM wclean GROUP BY 1, 2, 3))"""

_JOINED = _SELECTION + "," + _SERIES + """,
indoor AS (
  SELECT m.site_id, CAST(m.bucket_15min AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
         max(CASE WHEN m.clean_sensor_name = s.temp_sensor THEN CAST(m.avg_value AS DOUBLE) END) AS indoor_temp,
         max(CASE WHEN m.clean_sensor_name = s.hum_sensor THEN CAST(m.avg_value AS DOUBLE) END) AS indoor_hum
  FROM climate_mart m JOIN sel s USING (site_id) GROUP BY 1, 2),
joined AS (
  SELECT i.site_id, i.ts, i.indoor_temp, i.indoor_hum, w.outdoor_temp, w.outdoor_humidity, w.solar_radiation
  FROM indoor i JOIN sites USING (site_id)
  JOIN wseries w ON w.latitude = sites.latitude AND w.longitude = sites.longitude AND w.ts = i.ts)"""


def _ah(t: str, rh: str) -> str:
    return (f"216.7 * ((6.112 * exp((17.67 * {t}) / (243.5 + {t}))) * ({rh} / 100.0) / (273.15 + {t}))")


def _filled(col: str) -> str:
    frame = "PARTITION BY site_id ORDER BY ts"
    return (f"coalesce(last_value({col} IGNORE NULLS) OVER ({frame} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),"
            f" first_value({col} IGNORE NULLS) OVER ({frame} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"
            f" AS {col}")


_FEATURES = _JOINED + """,
filled AS (
  SELECT site_id, ts, """ + ", ".join(_filled(c) for c in (
    "indoor_temp", "indoor_hum", "outdoor_temp", "outdoor_humidity", "solar_radiation")) + """
  FROM joined),
hum AS (
  SELECT *, """ + _ah("indoor_temp", "indoor_hum") + """ AS indoor_abs_humidity,
         """ + _ah("outdoor_temp", "outdoor_humidity") + """ AS outdoor_abs_humidity
  FROM filled),
shifted AS (
  SELECT *,
    lag(indoor_temp, 4) OVER (PARTITION BY site_id ORDER BY ts) AS indoor_temp_lag_1h,
    lag(indoor_hum, 4) OVER (PARTITION BY site_id ORDER BY ts) AS indoor_hum_lag_1h,
    lead(indoor_temp, 4) OVER (PARTITION BY site_id ORDER BY ts) AS target_temp_1h,
    lead(indoor_abs_humidity, 4) OVER (PARTITION BY site_id ORDER BY ts) AS target_hum_1h
  FROM hum),
features AS (
  SELECT site_id, ts AS timestamp, indoor_temp, indoor_hum, outdoor_temp, outdoor_humidity, solar_radiation,
         indoor_abs_humidity, outdoor_abs_humidity, indoor_temp_lag_1h, indoor_hum_lag_1h,
         target_temp_1h, target_hum_1h
  FROM shifted
  WHERE indoor_temp IS NOT NULL AND target_temp_1h IS NOT NULL
    AND indoor_temp_lag_1h IS NOT NULL AND outdoor_temp IS NOT NULL)"""

FEATURE_MATRIX_SQL = "WITH " + _FEATURES + "\nSELECT * FROM features"

SELECT_SENSORS_SQL = "WITH " + _SELECTION + "\nSELECT * FROM sel"

JOIN_WEATHER_SQL = "WITH " + _JOINED + """
SELECT site_id, ts AS timestamp, indoor_temp, indoor_hum, outdoor_temp, outdoor_humidity, solar_radiation
FROM joined"""

ABSOLUTE_HUMIDITY_SQL = "WITH " + _JOINED + """
SELECT site_id, ts AS timestamp,
       """ + _ah("indoor_temp", "indoor_hum") + """ AS indoor_abs_humidity,
       """ + _ah("outdoor_temp", "outdoor_humidity") + """ AS outdoor_abs_humidity,
       """ + _ah("indoor_temp", "indoor_hum") + " - " + _ah("outdoor_temp", "outdoor_humidity") + """ AS ah_gap
FROM joined"""

WEATHER_SERIES_SQL = "WITH " + _SERIES + """
SELECT latitude, longitude, ts AS timestamp, outdoor_temp, outdoor_humidity, solar_radiation, fetch_id
FROM wseries"""

WEATHER_ROWS_SQL = "WITH " + _SERIES + """
SELECT fetch_id, ts AS timestamp, outdoor_temp, outdoor_humidity, solar_radiation FROM wclean"""

SITE_WEATHER_SQL = "WITH " + _SERIES + """
SELECT s.site_id, w.ts AS timestamp, w.outdoor_temp, w.outdoor_humidity, w.solar_radiation
FROM sites s JOIN wseries w ON w.latitude = s.latitude AND w.longitude = s.longitude"""

DEW_POINT_SQL = "WITH " + _SERIES + """,
sw AS (
  SELECT s.site_id, w.ts, w.outdoor_temp AS t, w.outdoor_humidity AS rh
  FROM sites s JOIN wseries w ON w.latitude = s.latitude AND w.longitude = s.longitude)
SELECT site_id, ts AS timestamp,
       CASE WHEN rh > 0 THEN 243.5 * (ln(rh / 100.0) + 17.67 * t / (243.5 + t))
                            / (17.67 - (ln(rh / 100.0) + 17.67 * t / (243.5 + t))) END AS dew_point
FROM sw"""

WEATHER_FETCH_CHECK_SQL = """
SELECT fetch_id,
       CASE WHEN end_epoch > start_epoch THEN CAST(ceil((end_epoch - start_epoch) / 900.0) AS BIGINT) ELSE 0 END AS grid_len,
       CAST(len(temperature_2m) AS INTEGER) AS len_temp,
       CAST(len(relative_humidity_2m) AS INTEGER) AS len_rh,
       CAST(len(direct_radiation) AS INTEGER) AS len_rad,
       CAST(len(list_filter(temperature_2m, lambda x: x IS NULL OR isnan(x)))
          + len(list_filter(relative_humidity_2m, lambda x: x IS NULL OR isnan(x)))
          + len(list_filter(direct_radiation, lambda x: x IS NULL OR isnan(x))) AS BIGINT) AS nan_count,
       len(temperature_2m) = grid_len AND len(relative_humidity_2m) = grid_len
         AND len(direct_radiation) = grid_len AS valid,
       CAST(to_timestamp(start_epoch) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_ts,
       CAST(to_timestamp(end_epoch) AT TIME ZONE 'UTC' AS TIMESTAMP) AS end_ts
FROM weather_responses"""

TIME_GRID_SQL = """
SELECT fetch_id, CAST(to_timestamp(start_epoch + 900 * k) AT TIME ZONE 'UTC' AS TIMESTAMP) AS timestamp,
       CAST(k AS INTEGER) AS k
FROM (SELECT fetch_id, start_epoch,
             unnest(range(CASE WHEN end_epoch > start_epoch
                               THEN CAST(ceil((end_epoch - start_epoch) / 900.0) AS BIGINT) ELSE 0 END)) AS k
      FROM weather_responses)"""

WEATHER_LOCATIONS_SQL = """
SELECT latitude, longitude, count(*) AS n_sites, min(site_id) AS first_site_id
FROM sites GROUP BY 1, 2"""

LATEST_TIMESTAMP_SQL = """
SELECT site_id, CAST(max(bucket_15min) AT TIME ZONE 'UTC' AS TIMESTAMP) AS latest,
       CAST(max(bucket_15min) AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 15 MINUTE AS target
FROM climate_mart GROUP BY 1"""

DAILY_ROOM_CLIMATE_SQL = """
SELECT site_id, clean_sensor_name, CAST(bucket_15min AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n, min(CAST(avg_value AS DOUBLE)) AS min_value, avg(CAST(avg_value AS DOUBLE)) AS mean_value,
       max(CAST(avg_value AS DOUBLE)) AS max_value
FROM climate_mart WHERE avg_value IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_ROLLUP_SQL = """
SELECT site_id, clean_sensor_name, date_trunc('hour', bucket_15min AT TIME ZONE 'UTC') AS hour,
       count(*) AS n_buckets, avg(CAST(avg_value AS DOUBLE)) AS avg_value
FROM climate_mart WHERE avg_value IS NOT NULL GROUP BY 1, 2, 3"""

DEDUPE_SENSOR_DATA_SQL = """
SELECT time, sensor_id, metric, count(*) AS n_copies FROM sensor_data GROUP BY 1, 2, 3"""

DEDUPE_RAW_EVENTS_SQL = """
SELECT kafka_partition, kafka_offset, any_value(kafka_key) AS kafka_key, any_value(value) AS value,
       any_value(kafka_timestamp) AS kafka_timestamp
FROM raw_sensor_events GROUP BY 1, 2"""

TOP_CHATTY_SENSORS_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, sensor_id, n FROM (
  SELECT day, sensor_id, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, sensor_id) AS rank
  FROM (SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, sensor_id, count(*) AS n FROM sensor_data GROUP BY 1, 2))
WHERE rank <= 10"""

UNKNOWN_SENSOR_REPORT_SQL = """
SELECT lower(trim(sensor_id)) AS sensor_key, count(*) AS n_readings, min(time) AS first_time, max(time) AS last_time
FROM sensor_data
WHERE lower(trim(sensor_id)) NOT IN (SELECT lower(trim(sensor_id)) FROM sensors)
GROUP BY 1"""

SENSOR_GAP_REPORT_SQL = """
SELECT site_id, clean_sensor_name, prev + INTERVAL 15 MINUTE AS gap_start, b AS gap_end,
       CAST(floor(epoch(b - prev) / 900) - 1 AS BIGINT) AS missing
FROM (SELECT site_id, clean_sensor_name, b, lag(b) OVER (PARTITION BY site_id, clean_sensor_name ORDER BY b) AS prev
      FROM (SELECT DISTINCT site_id, clean_sensor_name, bucket_15min AS b FROM climate_mart))
WHERE prev IS NOT NULL AND floor(epoch(b - prev) / 900) - 1 >= 4"""

_CLEAN_LOG = """
valid_log AS (SELECT * FROM forecast_log WHERE predicted_temp IS NOT NULL AND NOT isnan(predicted_temp)),
latest_log AS (
  SELECT site_id, room_sensor, target_timestamp,
         arg_max({'created_at': created_at, 'predicted_temp': predicted_temp, 'predicted_hum': predicted_hum},
                 (created_at, predicted_temp)) AS b
  FROM valid_log GROUP BY 1, 2, 3),
clean AS (
  SELECT site_id, room_sensor, target_timestamp, b.created_at AS created_at, b.predicted_temp AS predicted_temp,
         b.predicted_hum AS predicted_hum FROM latest_log)"""

FORECAST_LOG_CLEAN_SQL = "WITH " + _CLEAN_LOG + """
SELECT c.*, r.n_runs FROM clean c
JOIN (SELECT site_id, room_sensor, target_timestamp, count(*) AS n_runs FROM forecast_log GROUP BY 1, 2, 3) r
USING (site_id, room_sensor, target_timestamp)"""

_PAIRS = _CLEAN_LOG + """,
pairs AS (
  SELECT c.site_id, c.target_timestamp, c.predicted_temp, CAST(m.avg_value AS DOUBLE) AS actual
  FROM clean c JOIN climate_mart m
    ON m.site_id = c.site_id AND m.clean_sensor_name = c.room_sensor
   AND CAST(m.bucket_15min AT TIME ZONE 'UTC' AS TIMESTAMP) = c.target_timestamp
  WHERE m.avg_value IS NOT NULL)"""

FORECAST_ACCURACY_SQL = "WITH " + _PAIRS + """,
g AS (
  SELECT site_id, count(*) AS n, avg(abs(actual - predicted_temp)) AS mae,
         avg(predicted_temp - actual) AS bias, sum((actual - predicted_temp) ^ 2) AS sse,
         sum((actual - m) ^ 2) AS sst
  FROM (SELECT *, avg(actual) OVER (PARTITION BY site_id) AS m FROM pairs) GROUP BY 1
  UNION ALL
  SELECT NULL, count(*), avg(abs(actual - predicted_temp)), avg(predicted_temp - actual),
         sum((actual - predicted_temp) ^ 2), sum((actual - m) ^ 2)
  FROM (SELECT *, avg(actual) OVER () AS m FROM pairs))
SELECT site_id, n, mae, bias,
       CASE WHEN sst > 1e-9 THEN 1 - sse / sst WHEN sse <= 1e-9 THEN 1.0 ELSE 0.0 END AS r2
FROM g"""

FORECAST_BIAS_BY_HOUR_SQL = "WITH " + _PAIRS + """
SELECT CAST(hour(target_timestamp) AS INTEGER) AS hour, count(*) AS n, avg(predicted_temp - actual) AS bias,
       avg(abs(predicted_temp - actual)) AS mae
FROM pairs GROUP BY 1"""

WEATHER_COVERAGE_SQL = "WITH " + _SERIES + """,
sw AS (
  SELECT s.site_id, w.ts FROM sites s
  JOIN wseries w ON w.latitude = s.latitude AND w.longitude = s.longitude WHERE w.outdoor_temp IS NOT NULL),
b AS (SELECT DISTINCT site_id, CAST(bucket_15min AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts FROM climate_mart)
SELECT b.site_id, count(*) AS n_buckets, count(sw.ts) AS n_with_weather, count(sw.ts) / count(*) AS share
FROM b LEFT JOIN sw ON sw.site_id = b.site_id AND sw.ts = b.ts GROUP BY 1"""

MOLD_RISK_HOURS_SQL = """
WITH hum AS (
  SELECT site_id, lower(clean_sensor_name) AS name, arg_min(room, sensor_id) AS room
  FROM sensors WHERE kind = 'humidity' AND clean_sensor_name IS NOT NULL GROUP BY 1, 2),
settings AS (
  SELECT site_id, room, coalesce(any_value(rh_threshold), 70.0) AS threshold FROM rooms GROUP BY 1, 2)
SELECT m.site_id, h.room, CAST(m.bucket_15min AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_buckets,
       CAST(0.25 AS DOUBLE) * count(*) FILTER (WHERE CAST(m.avg_value AS DOUBLE) > coalesce(s.threshold, 70.0)) AS hours_above,
       max(CAST(m.avg_value AS DOUBLE)) AS max_rh
FROM climate_mart m JOIN hum h ON h.site_id = m.site_id AND h.name = lower(m.clean_sensor_name)
LEFT JOIN settings s ON s.site_id = m.site_id AND s.room IS NOT DISTINCT FROM h.room
GROUP BY 1, 2, 3"""

SITE_SENSOR_INVENTORY_SQL = "WITH " + _SELECTION + """
SELECT s.site_id,
       (SELECT count(*) FROM rooms r WHERE r.site_id = s.site_id) AS n_rooms,
       (SELECT count(*) FROM sensors x WHERE x.site_id = s.site_id) AS n_sensors,
       (SELECT count(*) FROM sensors x WHERE x.site_id = s.site_id AND x.kind = 'temperature') AS n_temp,
       (SELECT count(*) FROM sensors x WHERE x.site_id = s.site_id AND x.kind = 'humidity') AS n_hum,
       (SELECT count(DISTINCT clean_sensor_name) FROM climate_mart m WHERE m.site_id = s.site_id) AS n_mart_names,
       s.site_id IN (SELECT site_id FROM sel) AS has_pair
FROM sites s"""

LAG_LEAD_FEATURES_SQL = FEATURE_MATRIX_SQL.replace(
    "WITH ", "WITH ", 1).rsplit("SELECT * FROM features", 1)[0] + """
SELECT site_id, ts AS timestamp, indoor_temp_lag_1h, indoor_hum_lag_1h, target_temp_1h, target_hum_1h
FROM shifted"""

CHRONOLOGICAL_SPLIT_SQL = "WITH " + _FEATURES + """
SELECT site_id, timestamp,
       CASE WHEN row_number() OVER (PARTITION BY site_id ORDER BY timestamp) <= floor(0.8 * count(*) OVER (PARTITION BY site_id))
            THEN 'train' ELSE 'test' END AS split
FROM features"""

PERSISTENCE_BASELINE_SQL = "WITH " + _FEATURES + """,
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY site_id ORDER BY timestamp)
                      <= floor(0.8 * count(*) OVER (PARTITION BY site_id)) THEN 'train' ELSE 'test' END AS split
  FROM features),
site_mean AS (SELECT site_id, avg(target_temp_1h) AS sm FROM split WHERE split = 'train' GROUP BY 1),
all_mean AS (SELECT avg(target_temp_1h) AS am FROM split WHERE split = 'train'),
test AS (SELECT * FROM split JOIN site_mean USING (site_id), all_mean WHERE split = 'test')
SELECT site_id, count(*) AS n_test, avg(abs(target_temp_1h - indoor_temp)) AS mae_last,
       avg(abs(target_temp_1h - sm)) AS mae_mean FROM test GROUP BY 1
UNION ALL
SELECT NULL, count(*), avg(abs(target_temp_1h - indoor_temp)), avg(abs(target_temp_1h - am)) FROM test"""

VENTILATION_WINDOWS_SQL = "WITH " + _JOINED + """,
pos AS (
  SELECT site_id, ts, """ + _ah("indoor_temp", "indoor_hum") + " - " + _ah("outdoor_temp", "outdoor_humidity") + """ AS gap
  FROM joined),
runs AS (
  SELECT *, epoch(ts) // 900 - row_number() OVER (PARTITION BY site_id ORDER BY ts) AS run
  FROM pos WHERE gap > 0)
SELECT site_id, min(ts) AS window_start, max(ts) + INTERVAL 15 MINUTE AS window_end, count(*) AS n_buckets,
       avg(gap) AS mean_gap
FROM runs GROUP BY site_id, run"""

_STAGED = r"""
reg AS (
  SELECT lower(trim(sensor_id)) AS k,
         arg_min({'site_id': site_id, 'name': clean_sensor_name}, sensor_id) AS r
  FROM sensors GROUP BY 1),
typed AS (
  SELECT time, sensor_id, metric, lower(trim(sensor_id)) AS k,
         regexp_matches(metric, '^\s*\{') AND coalesce(json_valid(metric), false) AS is_obj,
         coalesce(json_valid(metric), false) AS is_json
  FROM sensor_data),
valued AS (
  SELECT *,
    CASE WHEN is_obj THEN
           CASE WHEN json_type(metric, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                  THEN CAST(json_extract(metric, '$.value') AS DOUBLE)
                WHEN json_type(metric, '$.value') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(metric, '$.value'),
                                        '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
                  THEN CAST(trim(json_extract_string(metric, '$.value')) AS DOUBLE) END
         WHEN is_json AND json_type(metric) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
           THEN CAST(trim(metric) AS DOUBLE) END AS value
  FROM typed),
staged AS (
  SELECT v.time, v.sensor_id, reg.r.site_id AS site_id, coalesce(reg.r.name, v.k) AS clean_sensor_name, v.value
  FROM valued v LEFT JOIN reg USING (k))"""

STAGE_READINGS_SQL = "WITH " + _STAGED + "\nSELECT * FROM staged"

BUCKET_MEAN_15MIN_SQL = "WITH " + _STAGED + """
SELECT site_id, timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time))) AS bucket_15min,
       clean_sensor_name, avg(value) AS avg_value
FROM staged WHERE value IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2, 3"""


def _features_over(source: str, keys: str) -> str:
    """Fill, humidity, row offsets and the drop rule over CTE ``source`` partitioned by ``keys``."""
    part = f"PARTITION BY {keys} ORDER BY ts"

    def filled(col: str) -> str:
        return (f"coalesce(last_value({col} IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),"
                f" first_value({col} IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"
                f" AS {col}")
    cols = ("indoor_temp", "indoor_hum", "outdoor_temp", "outdoor_humidity", "solar_radiation")
    return f"""
k_filled AS (SELECT {keys}, ts, {", ".join(filled(c) for c in cols)} FROM {source}),
k_hum AS (
  SELECT *, {_ah("indoor_temp", "indoor_hum")} AS indoor_abs_humidity,
         {_ah("outdoor_temp", "outdoor_humidity")} AS outdoor_abs_humidity
  FROM k_filled),
k_shifted AS (
  SELECT *,
    lag(indoor_temp, 4) OVER ({part}) AS indoor_temp_lag_1h,
    lag(indoor_hum, 4) OVER ({part}) AS indoor_hum_lag_1h,
    lead(indoor_temp, 4) OVER ({part}) AS target_temp_1h,
    lead(indoor_abs_humidity, 4) OVER ({part}) AS target_hum_1h
  FROM k_hum),
k_features AS (
  SELECT {keys}, ts AS timestamp, indoor_temp, indoor_hum, outdoor_temp, outdoor_humidity, solar_radiation,
         indoor_abs_humidity, outdoor_abs_humidity, indoor_temp_lag_1h, indoor_hum_lag_1h,
         target_temp_1h, target_hum_1h
  FROM k_shifted
  WHERE indoor_temp IS NOT NULL AND target_temp_1h IS NOT NULL
    AND indoor_temp_lag_1h IS NOT NULL AND outdoor_temp IS NOT NULL)"""


_SETTINGS = """
settings AS (
  SELECT site_id, room, coalesce(any_value(rh_threshold), 70.0) AS threshold,
         coalesce(any_value(wall_offset_c), 2.0) AS wall_offset_c,
         coalesce(any_value(is_cold_room), false) AS is_cold_room
  FROM rooms GROUP BY 1, 2)"""


def _assess(source: str) -> str:
    """Alert columns over CTE ``source`` holding site_id, room and the feature columns."""
    rh = ("100.0 * indoor_abs_humidity * (273.15 + indoor_temp)"
          " / (216.7 * 6.112 * exp(17.67 * indoor_temp / (243.5 + indoor_temp)))")
    g = "(ln(outdoor_humidity / 100.0) + 17.67 * outdoor_temp / (243.5 + outdoor_temp))"
    return f"""
a_base AS (
  SELECT f.*, coalesce(s.threshold, 70.0) AS threshold, coalesce(s.wall_offset_c, 2.0) AS wall_offset_c,
         coalesce(s.is_cold_room, false) AS is_cold_room
  FROM {source} f LEFT JOIN settings s ON s.site_id = f.site_id AND s.room = f.room),
a_cols AS (
  SELECT *, {rh} AS rh,
         CASE WHEN outdoor_humidity > 0 THEN 243.5 * {g} / (17.67 - {g}) END AS dew_point,
         indoor_temp - wall_offset_c AS wall_temp
  FROM a_base),
a_flags AS (
  SELECT *, CASE WHEN rh IS NOT NULL THEN round(rh, 6) > threshold END AS alert,
         CASE WHEN NOT is_cold_room THEN false
              WHEN dew_point IS NULL OR wall_temp IS NULL THEN NULL
              ELSE dew_point >= wall_temp END AS guard
  FROM a_cols),
assessed AS (
  SELECT *, CASE WHEN alert IS NULL THEN NULL WHEN NOT alert THEN 'none'
                 WHEN guard IS NULL THEN NULL WHEN guard THEN 'suppressed'
                 WHEN outdoor_abs_humidity IS NULL OR indoor_abs_humidity IS NULL THEN NULL
                 WHEN outdoor_abs_humidity < indoor_abs_humidity THEN 'ventilate'
                 ELSE 'alert_only' END AS advice
  FROM a_flags)"""


_SITE_ASSESSED = "WITH " + _FEATURES + "," + _SETTINGS + """,
site_rows AS (
  SELECT f.*, lower(CASE WHEN contains(s.temp_sensor, '_')
                         THEN regexp_extract(s.temp_sensor, '^(.*)_[^_]*$', 1) ELSE s.temp_sensor END) AS room
  FROM features f JOIN sel s USING (site_id)),""" + _assess("site_rows")

MOLD_ALERT_SQL = _SITE_ASSESSED + "\nSELECT site_id, timestamp, room, rh, threshold, alert FROM assessed"

CONDENSATION_GUARD_SQL = _SITE_ASSESSED + "\nSELECT site_id, timestamp, room, dew_point, wall_temp, guard FROM assessed"

VENTILATION_ADVICE_SQL = _SITE_ASSESSED + "\nSELECT site_id, timestamp, room, advice FROM assessed"

_ROOM_FEATURES = "WITH " + _SERIES + """,
reg AS (
  SELECT DISTINCT site_id, lower(clean_sensor_name) AS name, room, kind FROM sensors
  WHERE kind IN ('temperature', 'humidity') AND room IS NOT NULL AND clean_sensor_name IS NOT NULL),
matched AS (
  SELECT DISTINCT n.site_id, r.room, r.kind, n.clean_sensor_name
  FROM (SELECT DISTINCT site_id, clean_sensor_name FROM climate_mart) n
  JOIN reg r ON r.site_id = n.site_id AND r.name = lower(n.clean_sensor_name)),
pairs AS (
  SELECT site_id, room, max(clean_sensor_name) FILTER (WHERE kind = 'temperature') AS temp_sensor,
         max(clean_sensor_name) FILTER (WHERE kind = 'humidity') AS hum_sensor
  FROM matched GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE kind = 'temperature') = 1 AND count(*) FILTER (WHERE kind = 'humidity') = 1),
room_indoor AS (
  SELECT p.site_id, p.room, CAST(m.bucket_15min AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
         max(CASE WHEN m.clean_sensor_name = p.temp_sensor THEN CAST(m.avg_value AS DOUBLE) END) AS indoor_temp,
         max(CASE WHEN m.clean_sensor_name = p.hum_sensor THEN CAST(m.avg_value AS DOUBLE) END) AS indoor_hum
  FROM climate_mart m JOIN pairs p ON p.site_id = m.site_id
   AND m.clean_sensor_name IN (p.temp_sensor, p.hum_sensor)
  GROUP BY 1, 2, 3),
room_joined AS (
  SELECT i.*, w.outdoor_temp, w.outdoor_humidity, w.solar_radiation
  FROM room_indoor i JOIN sites s ON s.site_id = i.site_id
  JOIN wseries w ON w.latitude = s.latitude AND w.longitude = s.longitude AND w.ts = i.ts),""" + \
    _features_over("room_joined", "site_id, room")

ROOM_FEATURE_MATRIX_SQL = _ROOM_FEATURES + "\nSELECT * FROM k_features"

_ROOM_ASSESSED = _ROOM_FEATURES + "," + _SETTINGS + "," + _assess("k_features")

ROOM_ADVICE_SQL = _ROOM_ASSESSED + "\nSELECT site_id, room, timestamp, rh, dew_point, wall_temp, advice FROM assessed"

CONDENSATION_RISK_HOURS_SQL = _ROOM_ASSESSED + """
SELECT site_id, room, CAST(timestamp AS DATE) AS day, count(*) AS n_buckets,
       CAST(0.25 AS DOUBLE) * count(*) FILTER (WHERE dew_point >= wall_temp) AS hours_guard,
       min(wall_temp - dew_point) AS min_margin
FROM assessed WHERE is_cold_room GROUP BY 1, 2, 3"""

REGULAR_GRID_FRAME_SQL = "WITH " + _JOINED + """,
span AS (SELECT site_id, min(ts) AS t0, max(ts) AS t1 FROM joined GROUP BY 1),
grid AS (SELECT site_id, unnest(range(t0, t1 + INTERVAL 1 SECOND, INTERVAL 15 MINUTE)) AS ts FROM span),
site_w AS (
  SELECT s.site_id, w.ts, w.outdoor_temp, w.outdoor_humidity, w.solar_radiation FROM sites s
  JOIN wseries w ON w.latitude = s.latitude AND w.longitude = s.longitude),
gridded AS (
  SELECT g.site_id, g.ts, j.indoor_temp, j.indoor_hum, sw.outdoor_temp, sw.outdoor_humidity, sw.solar_radiation
  FROM grid g LEFT JOIN joined j ON j.site_id = g.site_id AND j.ts = g.ts
  LEFT JOIN site_w sw ON sw.site_id = g.site_id AND sw.ts = g.ts),""" + \
    _features_over("gridded", "site_id") + "\nSELECT * FROM k_features"

MART_SCAN_SQL = """
SELECT site_id, CAST(bucket_15min AT TIME ZONE 'UTC' AS TIMESTAMP) AS timestamp, clean_sensor_name,
       CAST(avg_value AS DOUBLE) AS avg_value
FROM climate_mart"""


def _es(t: str) -> str:
    return f"(6.112 * exp(17.67 * {t} / (243.5 + {t})))"


VAPOR_PRESSURE_SQL = "WITH " + _JOINED + f"""
SELECT site_id, ts AS timestamp, {_es("indoor_temp")} AS indoor_es_hpa,
       {_es("indoor_temp")} * (indoor_hum / 100.0) AS indoor_e_hpa,
       {_es("outdoor_temp")} AS outdoor_es_hpa,
       {_es("outdoor_temp")} * (outdoor_humidity / 100.0) AS outdoor_e_hpa
FROM joined"""

REPORTING_INTERVALS_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, time FROM sensor_data),
iv AS (
  SELECT sensor_id, epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY sensor_id ORDER BY time)) AS us FROM t),
v AS (SELECT sensor_id, us / 1000000.0 AS s FROM iv WHERE us IS NOT NULL),
r AS (
  SELECT sensor_id, s, row_number() OVER (PARTITION BY sensor_id ORDER BY s) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM v)
SELECT sensor_id, CAST(max(n) AS BIGINT) AS n_intervals, max(CASE WHEN rn = ceil(n / 2.0) THEN s END) AS median_s,
       max(s) AS max_s
FROM r GROUP BY 1"""

PAYLOAD_SHAPE_PROFILE_SQL = "WITH " + _STAGED + r""",
shaped AS (
  SELECT reg.r.site_id AS site_id, coalesce(reg.r.name, v.k) AS clean_sensor_name, v.value,
         CASE WHEN v.is_obj THEN 'object'
              WHEN v.is_json AND json_type(v.metric) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'bare_number'
              ELSE 'other' END AS shape
  FROM valued v LEFT JOIN reg USING (k))
SELECT site_id, clean_sensor_name, count(*) AS n, count(value) AS n_numeric,
       count(*) FILTER (WHERE shape = 'object') AS n_object,
       count(*) FILTER (WHERE shape = 'bare_number') AS n_bare_number,
       count(*) FILTER (WHERE shape = 'other') AS n_other
FROM shaped GROUP BY 1, 2"""

IMPLAUSIBLE_READINGS_SQL = "WITH " + _STAGED + """,
kinds AS (SELECT lower(trim(sensor_id)) AS k, arg_min(kind, sensor_id) AS kind FROM sensors GROUP BY 1)
SELECT s.time, s.sensor_id, kinds.kind, s.value
FROM staged s JOIN kinds ON kinds.k = lower(trim(s.sensor_id))
WHERE s.value IS NOT NULL
  AND ((kinds.kind = 'temperature' AND (s.value < -40 OR s.value > 60))
    OR (kinds.kind = 'humidity' AND (s.value < 0 OR s.value > 100)))"""

SENSOR_LAST_SEEN_SQL = """
WITH per_key AS (
  SELECT lower(trim(sensor_id)) AS k, count(*) AS n, max(time) AS last_time FROM sensor_data GROUP BY 1),
as_of AS (SELECT max(time) AS t FROM sensor_data)
SELECT s.sensor_id, s.site_id, coalesce(p.n, 0) AS n_readings, p.last_time,
       p.last_time IS NULL OR p.last_time < (SELECT t FROM as_of) - INTERVAL 6 HOUR AS stale
FROM sensors s LEFT JOIN per_key p ON p.k = lower(trim(s.sensor_id))"""

MART_MERGE_SQL = "WITH " + _STAGED + """,
fresh AS (
  SELECT site_id, timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time))) AS bucket_15min,
         clean_sensor_name, avg(value) AS avg_value
  FROM staged WHERE value IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(f.site_id, m.site_id) AS site_id, coalesce(f.bucket_15min, m.bucket_15min) AS bucket_15min,
       coalesce(f.clean_sensor_name, m.clean_sensor_name) AS clean_sensor_name,
       CASE WHEN f.site_id IS NOT NULL THEN f.avg_value ELSE CAST(m.avg_value AS DOUBLE) END AS avg_value
FROM fresh f FULL OUTER JOIN climate_mart m
  ON f.site_id = m.site_id AND f.bucket_15min = m.bucket_15min AND f.clean_sensor_name = m.clean_sensor_name"""

FORECAST_WEATHER_ERROR_SQL = "WITH " + _SERIES + """,
fc AS (
  SELECT latitude, longitude, ts, outdoor_temp, fetch_id,
         CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched
  FROM wclean),
observed AS (
  SELECT f.latitude, f.longitude, f.ts,
         arg_max({'t': f.outdoor_temp}, (f.fetched, f.fetch_id)).t AS observed_temp
  FROM fc f WHERE f.fetched >= f.ts + INTERVAL 6 HOUR GROUP BY 1, 2, 3)
SELECT CAST(floor(epoch(f.ts - f.fetched) / 3600) AS INTEGER) AS lead_hours, count(*) AS n,
       avg(abs(f.outdoor_temp - o.observed_temp)) AS mae_temp
FROM fc f JOIN observed o ON o.latitude = f.latitude AND o.longitude = f.longitude AND o.ts = f.ts
WHERE f.ts > f.fetched AND f.outdoor_temp IS NOT NULL AND o.observed_temp IS NOT NULL
GROUP BY 1"""

SENSOR_OUTAGE_ALERTS_SQL = """
with span as (select min(time) as t0, max(time) as t1 from sensor_data),
watch as (
    select sensors.*, greatest(t0, installed_at) as t_from, least(t1, coalesce(removed_at, t1)) as t_to
    from sensors, span where kind in ('temperature', 'humidity')),
marks as (
    select sensor_id, t_from as t, 0 as mark from watch
    union all select sensor_id, t_to, 2 from watch
    union all select watch.sensor_id, time, 1 from watch
    join sensor_data d on lower(trim(d.sensor_id)) = lower(trim(watch.sensor_id)) and time between t_from and t_to),
steps as (
    select sensor_id, t, lead(t) over w as next_t, lead(mark) over w as next_mark
    from marks window w as (partition by sensor_id order by t, mark))
select site_id, sensor_id, room, kind, t as silent_from, case when next_mark = 1 then next_t end as resumed_at
from steps join watch using (sensor_id) where t_from <= t_to and next_t - t > interval 1 hour
"""

VENTILATION_EFFECT_SQL = "WITH " + _STAGED + """,
entry AS (SELECT lower(trim(sensor_id)) AS k, min(sensor_id) AS sensor_id, arg_min(site_id, sensor_id) AS site_id,
               arg_min(struct_pack(room := room), sensor_id).room AS room, arg_min(kind, sensor_id) AS kind FROM sensors GROUP BY 1),
air AS (
  SELECT entry.site_id, entry.room, entry.kind, time, avg(DISTINCT value) AS v
  FROM staged JOIN entry ON entry.k = lower(trim(staged.sensor_id))
  WHERE (entry.kind = 'temperature' AND value BETWEEN -40 AND 60) OR (entry.kind = 'humidity' AND value BETWEEN 0 AND 100) GROUP BY ALL),
told AS (
  SELECT DISTINCT entry.site_id, entry.room, entry.sensor_id, time,
         CASE WHEN lower(trim(metric)) = 'on' OR (json_valid(metric) AND json_extract_string(metric, '$.contact') = 'false') THEN true
              WHEN lower(trim(metric)) = 'off' OR (json_valid(metric) AND json_extract_string(metric, '$.contact') = 'true') THEN false END AS is_open
  FROM sensor_data d JOIN entry ON entry.k = lower(trim(d.sensor_id)) WHERE entry.kind = 'contact' AND entry.room IS NOT NULL),
followed AS (SELECT *, coalesce(lag(is_open) OVER (PARTITION BY sensor_id ORDER BY time, is_open), false) AS was FROM told WHERE is_open IS NOT NULL),
turns AS (SELECT *, lead(time) OVER (PARTITION BY sensor_id ORDER BY time, is_open) AS closed_at FROM followed WHERE is_open != was),
opened AS (SELECT site_id, room, sensor_id, time AS opened_at, closed_at FROM turns WHERE is_open AND closed_at IS NOT NULL),
known AS (
  SELECT o.*, t0.v AS t0, h0.v AS h0, t1.v AS t1, h1.v AS h1 FROM opened o
  ASOF LEFT JOIN (SELECT * FROM air WHERE kind = 'temperature') t0 ON t0.site_id = o.site_id AND t0.room = o.room AND o.opened_at >= t0.time
  ASOF LEFT JOIN (SELECT * FROM air WHERE kind = 'humidity') h0 ON h0.site_id = o.site_id AND h0.room = o.room AND o.opened_at >= h0.time
  ASOF LEFT JOIN (SELECT * FROM air WHERE kind = 'temperature') t1 ON t1.site_id = o.site_id AND t1.room = o.room AND o.closed_at >= t1.time
  ASOF LEFT JOIN (SELECT * FROM air WHERE kind = 'humidity') h1 ON h1.site_id = o.site_id AND h1.room = o.room AND o.closed_at >= h1.time)
SELECT site_id, room, sensor_id, opened_at, closed_at,
       216.7 * (6.112 * exp(17.67 * t0 / (243.5 + t0)) * h0 / 100) / (273.15 + t0) AS ah_before,
       216.7 * (6.112 * exp(17.67 * t1 / (243.5 + t1)) * h1 / 100) / (273.15 + t1) AS ah_after,
       ah_after - ah_before AS ah_change
FROM known"""

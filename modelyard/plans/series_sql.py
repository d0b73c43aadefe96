"""DuckDB SQL equivalents of the time series queries, using a single window partition per series."""

MEASURE_NUMBERS = range(1, 7)


def _expand_per_measure(template: str, separator: str = ", ") -> str:
    """Repeat the template for each measure, replacing ``#`` with the measure number."""
    return separator.join(
        template.replace("#", str(number)) for number in MEASURE_NUMBERS
    )


def _build_frame_ctes(key_expr: str) -> str:
    """Build the CTEs from ``dated`` through ``frame``, selecting ``key_expr`` as meter_id."""
    return f"""
dated AS (
    SELECT reading_id, {key_expr} AS meter_id, dt, {_expand_per_measure("CASE WHEN NOT isnan(m#) THEN m# END AS m#")},
           row_number() OVER (PARTITION BY {key_expr} ORDER BY dt, reading_id) AS i
    FROM meter_readings WHERE dt IS NOT NULL),
neighbours AS (
    SELECT *, {_expand_per_measure('''
           last_value(m# IGNORE NULLS) OVER back AS vp#,
           max(CASE WHEN m# IS NOT NULL THEN i END) OVER back AS p#,
           first_value(m# IGNORE NULLS) OVER ahead AS vn#,
           min(CASE WHEN m# IS NOT NULL THEN i END) OVER ahead AS n#''')}
    FROM dated
    WINDOW back AS (PARTITION BY meter_id ORDER BY i ROWS UNBOUNDED PRECEDING),
           ahead AS (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
    SELECT reading_id, meter_id, dt, {_expand_per_measure('''
           CASE WHEN m# IS NOT NULL THEN m#
                WHEN p# IS NULL OR i - p# > 10 THEN NULL
                WHEN n# IS NULL THEN vp#
                WHEN isinf(vp#) AND isinf(vn#) AND vp# <> vn# THEN NULL
                WHEN isinf(vp#) THEN vp#
                WHEN isinf(vn#) THEN vn#
                ELSE vp# + (vn# - vp#) * (i - p#) / (n# - p#) END AS m#''')}
    FROM neighbours),
hourly AS (
    SELECT meter_id, date_trunc('hour', dt) AS hour_start, {_expand_per_measure("nullif(avg(m#), 'nan'::DOUBLE) AS m#")}
    FROM filled GROUP BY ALL),
frame AS (
    SELECT this.meter_id, this.hour_start, {_expand_per_measure("earlier.m# AS var#_lag1")}, this.m1 AS target
    FROM hourly this JOIN hourly earlier
      ON earlier.meter_id = this.meter_id AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
    WHERE {_expand_per_measure("this.m# IS NOT NULL AND earlier.m# IS NOT NULL", " AND ")})"""


def time_split(source: str) -> str:
    """Build a query that adds row_no and a chronological train/test split to ``source``."""
    return f"""
    SELECT *, CASE WHEN row_no <= train_rows THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY hour_start) AS row_no,
                 count(*) OVER (PARTITION BY meter_id) AS frame_rows,
                 CASE WHEN frame_rows > 12000 THEN 12000 ELSE frame_rows * 7 // 10 END AS train_rows
          FROM {source})"""


FEATURES = _expand_per_measure("var#_lag1")
HAS_INFINITE_FEATURES = "(" + _expand_per_measure("isinf(var#_lag1)", " OR ") + ")"
FRAME_CTES = _build_frame_ctes("meter_id")
SPLIT_CTES = f"""{FRAME_CTES},
finite_frame AS (SELECT * FROM frame WHERE NOT {HAS_INFINITE_FEATURES} AND isfinite(target)),
split_frame AS ({time_split("finite_frame")})"""

SCAN_EXCLUDING = "SELECT * EXCLUDE (global_intensity) FROM meter_readings"

INTERPOLATE_LIMITED = f"WITH {FRAME_CTES} SELECT * FROM filled"

PREPARE_SERIES = f"WITH {FRAME_CTES} SELECT * FROM frame"

PREPARE_SINGLE_SERIES = f"""
WITH {_build_frame_ctes("0 * meter_id")}
SELECT hour_start, {FEATURES}, target, split FROM ({time_split("frame")})"""

GAP_REPORT = f"""
WITH {FRAME_CTES},
missing AS ({_expand_per_measure(
    "SELECT meter_id, 'm#' AS measure, reading_id, dt, i, p# AS p, n# AS n FROM neighbours WHERE m# IS NULL",
    " UNION ALL ",
)})
SELECT meter_id, measure, arg_min(reading_id, i) AS first_reading_id, min(dt) AS first_dt, max(dt) AS last_dt,
       count(*) AS gap_rows,
       CASE WHEN p IS NULL THEN 'leading' WHEN n IS NULL THEN 'trailing' ELSE 'inner' END AS kind,
       CASE WHEN p IS NULL THEN 0 ELSE least(count(*), 10) END AS fillable_rows
FROM missing GROUP BY meter_id, measure, p, n"""

RESAMPLE_HOURLY = f"""
SELECT meter_id, date_trunc('hour', dt) AS hour_start, count(*) AS readings,
       {_expand_per_measure("nullif(avg(m#) FILTER (WHERE NOT isnan(m#)), 'nan'::DOUBLE) AS m#")}
FROM meter_readings WHERE dt IS NOT NULL GROUP BY ALL"""

_HOURLY_GRID_CTE = """
grid AS (
    SELECT meter_id, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT meter_id, date_trunc('hour', min(dt)) AS first_hour, date_trunc('hour', max(dt)) AS last_hour
          FROM meter_readings WHERE dt IS NOT NULL GROUP BY meter_id))"""

RESAMPLE_DENSE = f"""
WITH {_HOURLY_GRID_CTE}
SELECT meter_id, hour_start, coalesce(readings, 0) AS readings, {_expand_per_measure("m#")}
FROM grid LEFT JOIN ({RESAMPLE_HOURLY}) USING (meter_id, hour_start)"""

SUPERVISED_FRAME = f"""
WITH {FRAME_CTES}
SELECT meter_id, hour_start, {FEATURES}, {_expand_per_measure("m# AS var#_now")}
FROM frame JOIN hourly USING (meter_id, hour_start)"""

SUPERVISED_MULTISTEP = f"""
WITH {FRAME_CTES}, {_HOURLY_GRID_CTE},
shifted AS (
    SELECT meter_id, hour_start, {_expand_per_measure("lag(m#, 3) OVER w AS var#_lag3")}, {_expand_per_measure("lag(m#, 2) OVER w AS var#_lag2")},
           {_expand_per_measure("lag(m#) OVER w AS var#_lag1")}, {_expand_per_measure("m# AS var#_now")}, {_expand_per_measure("lead(m#) OVER w AS var#_lead1")}
    FROM grid LEFT JOIN hourly USING (meter_id, hour_start)
    WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start))
SELECT *, list_count([{_expand_per_measure("var#_lag3, var#_lag2, var#_lag1, var#_now, var#_lead1")}]) = 30 AS complete
FROM shifted"""

CHRONOLOGICAL_SPLIT = f"WITH {SPLIT_CTES} SELECT meter_id, hour_start, row_no, split, target FROM split_frame"

FEATURE_TENSOR = f"""
WITH {SPLIT_CTES} SELECT meter_id, hour_start, split, [[{FEATURES}]] AS features, target FROM split_frame"""

PREVIEW_FRAME = f"""
WITH {FRAME_CTES}
SELECT meter_id, (row_number() OVER (PARTITION BY meter_id ORDER BY hour_start))::INT AS place,
       hour_start, {FEATURES}, target
FROM frame QUALIFY place <= 5"""

FINITE_AUDIT = f"""
WITH {FRAME_CTES}
SELECT meter_id, count(hour_start) AS frame_rows,
       count(*) FILTER (WHERE {HAS_INFINITE_FEATURES}) AS bad_feature_rows,
       count(*) FILTER (WHERE isinf(target)) AS bad_target_rows,
       min(hour_start) FILTER (WHERE {HAS_INFINITE_FEATURES} OR isinf(target)) AS first_bad_hour,
       CASE WHEN frame_rows = 0 THEN 'empty' WHEN bad_feature_rows > 0 THEN 'bad_features'
            WHEN bad_target_rows > 0 THEN 'bad_target' ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT meter_id FROM meter_readings) LEFT JOIN frame USING (meter_id)
GROUP BY meter_id"""

SERIES_COVERAGE = f"""
WITH {FRAME_CTES},
received AS (
    SELECT meter_id, count(*) AS readings, count(*) - count(dt) AS undated, count(dt) - count(DISTINCT dt) AS repeated,
           count(*) FILTER (WHERE received_at > dt + INTERVAL 1 HOUR) AS late,
           coalesce(date_diff('hour', date_trunc('hour', min(dt)), date_trunc('hour', max(dt))) + 1, 0) AS span_hours,
           span_hours - count(DISTINCT date_trunc('hour', dt)) AS empty_hours
    FROM meter_readings GROUP BY meter_id)
SELECT received.*, coalesce(n, 0) AS frame_rows, coalesce(n, 0) > 12000 AS full_split
FROM received LEFT JOIN (SELECT meter_id, count(*) AS n FROM frame GROUP BY meter_id) USING (meter_id)"""

_EARLY_READINGS = (
    "(SELECT * FROM meter_readings WHERE received_at < TIMESTAMP '2024-09-09')"
)

REFRESH_FRAME_LATE_ROWS = f"""
SELECT merged.*, early.target AS previous_target
FROM ({PREPARE_SERIES}) merged
LEFT JOIN ({PREPARE_SERIES.replace("meter_readings", _EARLY_READINGS)}) early USING (meter_id, hour_start)"""

"""DuckDB SQL equivalents of the exact traffic reports, over views named after the input tables."""

PREPARED = r"""
stacked AS (
    SELECT 'train' AS dataset, * FROM traffic_train
    UNION ALL SELECT 'score', row_id, time, x, y, direction, NULL FROM traffic_score
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                        AND time >= '0001'
                   THEN try_cast(time AS TIMESTAMP) END AS observed_at
    FROM stacked
),
prepared AS (
    SELECT *, strftime(observed_at, '%a') AS week_day,
           (hour(observed_at) + if(minute(observed_at) > 30, 0.5, 0))::DOUBLE AS half_hour,
           coalesce(observed_at IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
                    AND direction <> '', false) AS is_valid
    FROM timed
),
history AS (SELECT * FROM prepared WHERE dataset = 'train'),
usable AS (SELECT * FROM history WHERE is_valid AND congestion IS NOT NULL)
"""

TIME_FEATURES = f"""
WITH {PREPARED}
SELECT dataset, row_id, x, y, direction, congestion AS label, observed_at, week_day, half_hour
FROM prepared
"""

FEATURE_VECTORS = f"""
WITH {PREPARED},
directions AS (
    SELECT list(direction ORDER BY n DESC, direction) AS known
    FROM (SELECT direction, count(*) AS n FROM history WHERE is_valid GROUP BY 1)
),
week_days AS (
    SELECT list(week_day ORDER BY n DESC, week_day) AS known
    FROM (SELECT week_day, count(*) AS n FROM history WHERE is_valid GROUP BY 1)
),
coded AS (
    SELECT *, coalesce((SELECT known FROM directions), []) AS known_directions,
           coalesce((SELECT known FROM week_days), []) AS known_days
    FROM prepared WHERE is_valid
)
SELECT dataset, row_id,
       [x::DOUBLE, y::DOUBLE, half_hour]
           || [(name = direction)::DOUBLE FOR name IN array_pop_back(known_directions)]
           || [(name = week_day)::DOUBLE FOR name IN array_pop_back(known_days)] AS features,
       NOT (list_contains(known_directions, direction) AND list_contains(known_days, week_day))
           AS has_unseen
FROM coded
"""

CONGESTION_PROFILE = f"""
WITH {PREPARED}
SELECT x, y, direction, week_day, half_hour, count(*) AS n_rows,
       avg(congestion) AS mean_congestion, min(congestion) AS min_congestion,
       max(congestion) AS max_congestion
FROM usable GROUP BY ALL
"""

CONGESTION_QUANTILES = f"""
WITH {PREPARED},
roadways AS (
    SELECT x, y, direction, count(*) AS n_rows, list(congestion ORDER BY congestion) AS ascending
    FROM usable GROUP BY ALL
)
SELECT x, y, direction, n_rows, ascending[(n_rows + 9) // 10] AS p10,
       ascending[(n_rows + 1) // 2] AS p50, ascending[(9 * n_rows + 9) // 10] AS p90
FROM roadways
"""

FEATURE_CORRELATION = f"""
WITH {PREPARED},
names AS (
    SELECT unnest(['x', 'y', 'half_hour', 'direction=' || direction, 'week_day=' || week_day])
        AS name
    FROM usable
),
long AS (SELECT *, unnest((SELECT list(DISTINCT name) FROM names)) AS feature FROM usable),
valued AS (
    SELECT feature, congestion,
           CASE feature WHEN 'x' THEN x WHEN 'y' THEN y WHEN 'half_hour' THEN half_hour
                ELSE (feature IN ('direction=' || direction, 'week_day=' || week_day))::DOUBLE
           END AS value
    FROM long
)
SELECT feature, count(*) AS n_rows, avg(value) AS mean_value,
       CASE WHEN min(value) < max(value) AND min(congestion) < max(congestion)
            THEN corr(value, congestion) END AS r
FROM valued GROUP BY feature
"""

BASELINE_FORECAST = f"""
WITH {PREPARED},
slots AS (
    SELECT x, y, direction, week_day, half_hour, avg(congestion) AS mean, count(*) AS n
    FROM usable GROUP BY ALL
),
roadways AS (
    SELECT x, y, direction, avg(congestion) AS mean, count(*) AS n FROM usable GROUP BY ALL
)
SELECT row_id,
       if(is_valid, coalesce(s.mean, r.mean, (SELECT avg(congestion) FROM usable)), NULL)
           AS congestion,
       CASE WHEN NOT is_valid THEN NULL WHEN s.n > 0 THEN 'slot' WHEN r.n > 0 THEN 'roadway'
            WHEN EXISTS (FROM usable) THEN 'overall' END AS basis,
       if(is_valid, coalesce(s.n, r.n, (SELECT count(*) FROM usable)), 0) AS n_history
FROM prepared
LEFT JOIN slots s USING (x, y, direction, week_day, half_hour)
LEFT JOIN roadways r USING (x, y, direction)
WHERE dataset = 'score'
"""

PARSED_TIMES = f"WITH {PREPARED} SELECT row_id, time, observed_at FROM history"

WEEKDAY_NAMES = f"WITH {PREPARED} SELECT row_id, time, week_day FROM history"

HALF_HOURS = f"WITH {PREPARED} SELECT row_id, time, half_hour FROM history"

LABELLED_REPORTS = (
    "SELECT row_id, time, x, y, direction, congestion AS label FROM traffic_train"
)

BLINDED_REPORTS = "SELECT row_id, time, x, y, direction FROM traffic_train"

REPORTS_HEADING = "SELECT * FROM traffic_train WHERE direction = 'NB'"

PREVIEW = f"""
WITH {PREPARED}
SELECT * EXCLUDE (dataset, is_valid) FROM history ORDER BY row_id LIMIT 20
"""

MOST_CONGESTED = """
SELECT row_number() OVER (ORDER BY congestion DESC NULLS LAST, row_id)::INT AS place, *
FROM traffic_train QUALIFY place <= 100
"""

ROADWAY_VALUE_COUNTS = """
SELECT column_name, value, count(*) AS n_rows
FROM (
    SELECT unnest(['x', 'y', 'direction']) AS column_name,
           unnest([x::VARCHAR, y::VARCHAR, direction]) AS value
    FROM traffic_train
)
GROUP BY ALL
"""

ROADWAY_VALUES = f"SELECT column_name, value FROM ({ROADWAY_VALUE_COUNTS})"

ONE_HOT_DIRECTIONS = """
WITH counts AS (
    SELECT direction, count(*) AS n FROM traffic_train WHERE direction <> '' GROUP BY 1
),
coded AS (
    SELECT *, (SELECT list(direction ORDER BY n DESC, direction) FROM counts) AS known
    FROM traffic_train WHERE direction <> ''
)
SELECT row_id, direction, [(name = direction)::DOUBLE FOR name IN array_pop_back(known)] AS one_hot
FROM coded
"""

ROADWAY_MEAN_ERROR = f"""
WITH {PREPARED},
errors AS (
    SELECT half_hour, congestion - avg(congestion) OVER (PARTITION BY x, y, direction) AS error
    FROM usable
)
SELECT half_hour, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse FROM errors GROUP BY 1
"""

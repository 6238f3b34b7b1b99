"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from grovecast.plans.sales import sql as sales
from grovecast.plans.sensor import sql as sensor
from grovecast.plans.traffic import sql as traffic

TRAFFIC_FEATURES = f"""
WITH {traffic.PREPARED}
SELECT DISTINCT row_id, observed_at, x, y, direction, congestion, week_day, half_hour
FROM history WHERE observed_at IS NOT NULL
"""

MONTHLY_TOTALS = f"""
WITH {sales.PREPARED}
SELECT year, month, count(*) AS n_rows, sum(num_sold)::BIGINT AS total_sold
FROM history WHERE sold_on IS NOT NULL GROUP BY ALL
"""

PACKED_UPLOADS = f"""
WITH {sensor.PARSED}
SELECT sequence, subject, n_readings, steps = range(30) AS is_complete,
       * EXCLUDE (sequence, subject, step, n_readings)
FROM ({sensor.build_packing_query("(SELECT DISTINCT * FROM uploaded)")})
"""

CORRELATIONS = f"SELECT channel, n_pairs, r FROM ({sensor.LABEL_CORRELATION})"

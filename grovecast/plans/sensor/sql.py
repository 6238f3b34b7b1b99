"""DuckDB SQL equivalents of the exact sensor reports, over views named after the input tables."""

from collections.abc import Sequence
from itertools import combinations

from grovecast.plans.sensor.data import MODEL_CHANNELS
from grovecast.sources.schemas import CHANNELS

_CHANNEL_COLUMNS = ", ".join(CHANNELS)
_CHANNEL_NAMES = f"(SELECT unnest({list(CHANNELS)}) AS channel)"
_MODEL_CHANNELS_FINITE = " AND ".join(
    f"coalesce(isfinite({c}), false)" for c in MODEL_CHANNELS
)

_INTEGER_PATTERN = r"'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _parse_integer_sql(field: str, sql_type: str) -> str:
    return f"if(regexp_full_match({field}, {_INTEGER_PATTERN}), try_cast({field} AS {sql_type}), NULL)"


def _parse_double_sql(field: str) -> str:
    value = f"try_cast(trim({field}) AS DOUBLE)"
    return f"if(regexp_full_match({field}, {_DECIMAL_PATTERN}) AND isfinite({value}), {value}, NULL)"


def _values(readings: str) -> str:
    """Build a subquery that unpivots to one row per reading and channel, nulling non-finite values."""
    return f"""(
        SELECT * EXCLUDE (raw), if(isfinite(raw), raw, NULL) AS value
        FROM (
            SELECT * EXCLUDE ({_CHANNEL_COLUMNS}), unnest({list(CHANNELS)}) AS channel, unnest([{_CHANNEL_COLUMNS}]) AS raw
            FROM {readings}
        )
    )"""


def build_packing_query(readings: str, channels: Sequence[str] = CHANNELS) -> str:
    """Build a query that packs readings into one row per sequence, with an array per channel."""
    order_by = "ORDER BY " + ", ".join(
        f"{c} NULLS FIRST" for c in ("step", "subject", *channels)
    )
    return f"""
    SELECT sequence, first(subject {order_by}) AS subject, first(step {order_by}) AS step,
           count(*) AS n_readings, list(step {order_by}) AS steps,
           {", ".join(f"list({name} {order_by}) AS {name}" for name in channels)}
    FROM {readings} GROUP BY sequence
    """


def build_complete_sequences_query(readings: str) -> str:
    return f"""(
        SELECT sequence, {", ".join(f"list({c} ORDER BY step) AS {c}" for c in MODEL_CHANNELS)}
        FROM (SELECT DISTINCT * FROM {readings}) GROUP BY sequence
        HAVING count(*) = 30 AND count(DISTINCT step) FILTER (step BETWEEN 0 AND 29) = 30
               AND bool_and({_MODEL_CHANNELS_FINITE})
    )"""


PARSED = f"""
fields AS (SELECT *, string_split(line, ',') AS f FROM sensor_score_lines),
typed AS (
    SELECT *, {_parse_integer_sql("f[1]", "BIGINT")} AS sequence, {_parse_integer_sql("f[2]", "BIGINT")} AS subject,
           {_parse_integer_sql("f[3]", "INT")} AS step,
           {", ".join(_parse_double_sql(f"f[{i}]") + f" AS {c}" for i, c in enumerate(CHANNELS, start=4))}
    FROM fields
),
parsed AS (
    SELECT *, CASE WHEN contains(line, 'sequence') THEN 'header'
                   WHEN len(f) < 16 THEN 'short'
                   WHEN sequence IS NULL OR subject IS NULL OR step IS NULL THEN 'bad_key'
                   WHEN list_count([{_CHANNEL_COLUMNS}]) < 13 THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM typed
),
uploaded AS (SELECT sequence, subject, step, {_CHANNEL_COLUMNS} FROM parsed WHERE status = 'ok')
"""

_CONSISTENT_STATES = """(
    SELECT sequence, min(state) AS state FROM sensor_labels GROUP BY sequence
    HAVING count(DISTINCT state) = 1 AND min(state) IN (0, 1)
)"""
_SEQUENCE_SUBJECTS = """(
    SELECT sequence, min(subject) AS subject, count(*) AS n_readings FROM sensor_train GROUP BY 1
)"""

DATA_LINES = "SELECT * FROM sensor_score_lines WHERE NOT contains(line, 'sequence')"

PARSED_READINGS = f"WITH {PARSED} SELECT * FROM uploaded"

INGESTED_READINGS = f"""
WITH {PARSED}
SELECT line_id, sequence, subject, step, {_CHANNEL_COLUMNS} FROM parsed WHERE status = 'ok'
"""

FILE_AUDIT = f"""
WITH {PARSED}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'bad_key') AS n_bad_key,
       count(*) FILTER (status = 'bad_value') AS n_bad_value,
       count(*) FILTER (status = 'ok') AS n_good,
       count(DISTINCT sequence) FILTER (status = 'ok') AS n_sequences,
       min(line_id) FILTER (status NOT IN ('ok', 'header')) AS first_bad_line_id
FROM parsed GROUP BY file_name
"""

FIELD_TYPES = f"""
WITH fields AS (
    SELECT field_no, string_split(line, ',')[field_no] AS field
    FROM (SELECT line, unnest(range(1, 17)) AS field_no FROM ({DATA_LINES}))
),
classed AS (
    SELECT field_no, CASE WHEN coalesce(field, '') = '' THEN 'missing'
                          WHEN {_parse_integer_sql("field", "INT")} IS NOT NULL THEN 'int'
                          WHEN {_parse_integer_sql("field", "BIGINT")} IS NOT NULL THEN 'bigint'
                          WHEN {_parse_double_sql("field")} IS NOT NULL THEN 'double'
                          ELSE 'string' END AS class
    FROM fields
),
counts AS (
    SELECT field_no::INT AS field_no, count(*) FILTER (class = 'missing') AS n_missing,
           count(*) FILTER (class = 'int') AS n_int, count(*) FILTER (class = 'bigint') AS n_bigint,
           count(*) FILTER (class = 'double') AS n_double,
           count(*) FILTER (class = 'string') AS n_string
    FROM range(1, 17) AS every_field(field_no) LEFT JOIN classed USING (field_no) GROUP BY 1
)
SELECT *, CASE WHEN n_string > 0 THEN 'string' WHEN n_double > 0 THEN 'double'
               WHEN n_bigint > 0 THEN 'bigint' WHEN n_int > 0 THEN 'int'
               ELSE 'string' END AS inferred_type,
       CASE greatest(n_int, n_bigint, n_double, n_string)
            WHEN n_string THEN 'string' WHEN n_double THEN 'double' WHEN n_bigint THEN 'bigint'
            ELSE 'int' END AS usual_type
FROM counts
"""

CHANNEL_DRIFT = f"""
WITH {PARSED},
training AS (
    SELECT channel, count(value) AS n_train, avg(value) AS train_mean,
           stddev_samp(value) AS train_std, min(value) AS low, max(value) AS high
    FROM {_CHANNEL_NAMES} LEFT JOIN {_values("sensor_train")} USING (channel) GROUP BY channel
)
SELECT channel, n_train, count(value) AS n_score, train_mean, avg(value) AS score_mean, train_std,
       stddev_samp(value) AS score_std, count(*) FILTER (value < low OR value > high) AS n_outside
FROM training LEFT JOIN {_values("uploaded")} USING (channel) GROUP BY ALL
"""

PACKED = build_packing_query("sensor_train")

PACKED_MODEL_CHANNELS = build_packing_query("sensor_train", MODEL_CHANNELS)

PACKED_SEGMENTS = f"""
WITH cut AS (SELECT *, unnest(range((n_readings + 29) // 30)) AS segment FROM ({PACKED})),
subjects AS (
    SELECT sequence, list(subject ORDER BY step NULLS FIRST, subject NULLS FIRST) AS subjects
    FROM sensor_train GROUP BY sequence
)
SELECT sequence, segment, subjects[start] AS subject, steps[start] AS step,
       least(30, n_readings - segment * 30) AS n_readings,
       {", ".join(f"{c}[start : start + 29] AS {c}" for c in ("steps", *CHANNELS))}
FROM (SELECT *, segment * 30 + 1 AS start FROM cut) JOIN subjects USING (sequence)
"""

FIRST_READINGS = f"SELECT sequence, subject, step FROM ({PACKED})"

SUMMARIES = f"""
SELECT sequence, channel, count(value) AS n_values, min(value) AS min_value,
       max(value) AS max_value, if(abs(avg(value)) <= 1e-9, 0, avg(value)) AS mean_value,
       sqrt(avg(value * value)) AS rms_value,
       list(value ORDER BY value NULLS LAST)[(count(value) + 1) // 2] AS median_value,
       stddev_samp(value) AS std_value
FROM {_values("sensor_train")} GROUP BY sequence, channel
"""

SEQUENCE_AUDIT = f"""
WITH readings AS (SELECT *, count(*) AS copies FROM sensor_train GROUP BY ALL),
marked AS (
    SELECT *, coalesce(step BETWEEN 0 AND 29, false) AS in_range,
           count(*) OVER (PARTITION BY sequence, step) AS at_step
    FROM readings
)
SELECT sequence, sum(copies)::BIGINT AS n_rows, count(*) AS n_readings,
       (30 - count(DISTINCT step) FILTER (in_range))::INT AS n_missing_steps,
       (count(DISTINCT step) FILTER (in_range AND at_step > 1))::INT AS n_conflicting_steps,
       count(*) FILTER (NOT in_range) AS n_stray,
       count(*) FILTER (NOT ({_MODEL_CHANNELS_FINITE})) AS n_nonfinite,
       count(DISTINCT subject) AS n_subjects,
       n_missing_steps + n_conflicting_steps + n_stray + n_nonfinite = 0 AS is_complete
FROM marked GROUP BY sequence
"""

LABEL_AUDIT = f"""
WITH labels AS (
    SELECT sequence, count(*) AS n, count(DISTINCT state) AS n_states, min(state) AS lowest
    FROM sensor_labels GROUP BY sequence
)
SELECT sequence, coalesce(owners.n_readings, 0) AS n_readings, coalesce(n, 0) AS n_label_rows,
       CASE WHEN owners.n_readings IS NULL THEN 'orphan' WHEN lowest IS NULL THEN 'unlabelled'
            WHEN n_states > 1 THEN 'conflict' WHEN lowest NOT IN (0, 1) THEN 'invalid'
            ELSE 'ok' END AS status,
       if(status = 'ok', lowest, NULL) AS state
FROM {_SEQUENCE_SUBJECTS} AS owners FULL JOIN labels USING (sequence)
"""

LABELLED_READINGS = """
SELECT * RENAME (state AS label) FROM sensor_train LEFT JOIN sensor_labels USING (sequence)
"""

LABELLED_SEQUENCES = f"""
SELECT * RENAME (state AS label) FROM {_SEQUENCE_SUBJECTS} LEFT JOIN sensor_labels USING (sequence)
"""

SUBJECT_BALANCE = f"""
SELECT subject, count(*) AS n_sequences, sum(n_readings)::BIGINT AS n_readings,
       sum(n_readings) / (SELECT count(*) FROM sensor_train) AS reading_share,
       count(state) AS n_labelled, count(*) FILTER (state = 1) AS n_positive,
       avg(state) AS positive_rate
FROM {_SEQUENCE_SUBJECTS} LEFT JOIN {_CONSISTENT_STATES} USING (sequence) GROUP BY subject
"""

FEATURE_VECTORS = f"""
SELECT sequence, {" || ".join(MODEL_CHANNELS)} AS features, state AS label
FROM {build_complete_sequences_query("sensor_train")} LEFT JOIN {_CONSISTENT_STATES} USING (sequence)
"""

CHANNEL_VECTORS = f"""
SELECT sequence, unnest({list(MODEL_CHANNELS)}) AS channel,
       unnest([{", ".join(MODEL_CHANNELS)}]) AS entries
FROM {build_complete_sequences_query("sensor_train")}
"""

UPLOAD_VECTORS = f"""
WITH {PARSED}
SELECT sequence, {" || ".join(MODEL_CHANNELS)} AS features FROM {build_complete_sequences_query("uploaded")}
"""

LABEL_CORRELATION = f"""
WITH joined AS (SELECT * FROM sensor_train LEFT JOIN sensor_labels USING (sequence)),
pairs AS (SELECT * FROM {_values("joined")} WHERE value IS NOT NULL AND state IS NOT NULL)
SELECT channel, (SELECT count(*) FROM joined) AS joined_rows, count(value) AS n_pairs,
       CASE WHEN min(value) < max(value) AND min(state) < max(state)
            THEN corr(value, state) END AS r
FROM {_CHANNEL_NAMES} LEFT JOIN pairs USING (channel) GROUP BY channel
"""

CORRELATION_MATRIX = " UNION ALL ".join(f"""
    SELECT '{a}' AS channel_a, '{b}' AS channel_b, count(*) AS n_pairs,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
    FROM sensor_train WHERE isfinite({a}) AND isfinite({b})
    """ for a, b in combinations(CHANNELS, 2))

STATS_BY_STATE = f"""
SELECT channel, state, count(value) AS n_values, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value) AS std_value
FROM (SELECT channel, unnest([0, 1]) AS state FROM {_CHANNEL_NAMES})
LEFT JOIN (SELECT * FROM {_values("sensor_train")} JOIN {_CONSISTENT_STATES} USING (sequence))
    USING (channel, state)
GROUP BY channel, state
"""

_AUC_OF_SCORES = f"""
ranked AS (
    SELECT channel, state, rank() OVER (PARTITION BY channel ORDER BY value)
           + (count(*) OVER (PARTITION BY channel, value) - 1) / 2 AS middle_rank
    FROM scores JOIN {_CONSISTENT_STATES} USING (sequence) WHERE value IS NOT NULL
)
SELECT channel, count(*) FILTER (state = 1) AS n_positive,
       count(*) FILTER (state = 0) AS n_negative,
       (sum(middle_rank) FILTER (state = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM {_CHANNEL_NAMES} LEFT JOIN ranked USING (channel) GROUP BY channel
"""

READING_AUC = f"WITH scores AS {_values('sensor_train')}, {_AUC_OF_SCORES}"

PEAK_AUC = f"""
WITH scores AS (
    SELECT sequence, channel, max(value) AS value FROM {_values("sensor_train")} GROUP BY ALL
),
{_AUC_OF_SCORES}
"""

"""DuckDB reference queries for the exact sales reports, over views named after the input tables."""

PREPARED = r"""
stacked AS (
    SELECT 'train' AS dataset, * FROM retail_train
    UNION ALL SELECT 'score', row_id, date, country, store, product, NULL FROM retail_score
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?') AND date >= '0001'
                   THEN try_cast(date AS DATE) END AS sold_on
    FROM stacked
),
prepared AS (
    SELECT *, year(sold_on)::INT AS year, month(sold_on)::INT AS month,
           day(sold_on)::INT AS day_of_month, isodow(sold_on)::INT AS day_of_week,
           (month(sold_on) = 12 AND day(sold_on) >= 28) OR dayofyear(sold_on) = 1 AS is_year_end,
           coalesce(sold_on IS NOT NULL AND store <> '' AND product <> '', false) AS is_valid
    FROM dated
),
history AS (SELECT * FROM prepared WHERE dataset = 'train'),
usable AS (SELECT * FROM history WHERE is_valid AND num_sold IS NOT NULL)
"""

# Adds a dense feature vector to each valid row, using category codes from a table named ``fitted``.
_ENCODING_CTES = """
stores AS (SELECT store AS name, count(*) AS n FROM fitted GROUP BY 1),
products AS (SELECT product AS name, count(*) AS n FROM fitted GROUP BY 1),
coded AS (
    SELECT *, coalesce((SELECT list(name ORDER BY n DESC, name) FROM stores), []) AS known_stores,
           coalesce((SELECT list(name ORDER BY n DESC, name) FROM products), []) AS known_products
    FROM prepared WHERE is_valid
),
encoded AS (
    SELECT *, [(name = store)::DOUBLE FOR name IN array_pop_back(known_stores)]
           || [(name = product)::DOUBLE FOR name IN array_pop_back(known_products)]
           || [day_of_week, month, day_of_month, is_year_end::INT]::DOUBLE[] AS features
    FROM coded
)
"""

VALUE_COUNTS = """
SELECT column_name, value, count(*) AS n_rows
FROM (
    SELECT unnest(['country', 'store', 'product']) AS column_name,
           unnest([country, store, product]) AS value
    FROM retail_train
)
GROUP BY ALL
"""

DISTINCT_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           coalesce(list({name} ORDER BY {name}) FILTER ({name} IS NOT NULL), [])
               AS distinct_values,
           count({name}) AS n_values, count(*) > count({name}) AS has_null
    FROM (SELECT DISTINCT {name} FROM retail_train)
    """ for name in ("country", "store"))

STORE_ROWS = "SELECT * FROM retail_train WHERE store = 'Quillo''s Corner'"

TOP_ROWS = """
SELECT row_number() OVER (ORDER BY num_sold DESC NULLS LAST, row_id)::INT AS place, *
FROM retail_train QUALIFY place <= 100
"""

MONTHLY_TOTALS = f"""
WITH {PREPARED}
SELECT year, month, sum(num_sold)::BIGINT AS total_sold
FROM history WHERE sold_on IS NOT NULL GROUP BY ALL
"""

MONTHS_IN_ORDER = f"""
SELECT *, row_number() OVER (ORDER BY year, month)::INT AS line_no FROM ({MONTHLY_TOTALS})
"""

DAILY_REPORT = f"""
WITH {PREPARED}
SELECT sold_on, sum(num_sold)::BIGINT AS total_sold
FROM history WHERE sold_on IS NOT NULL GROUP BY ALL
"""

CALENDAR_FEATURES = f"""
WITH {PREPARED}
SELECT * EXCLUDE (date, sold_on, is_valid) FROM prepared
"""

FEATURE_VECTORS = f"""
WITH {PREPARED}, fitted AS (SELECT * FROM history WHERE is_valid), {_ENCODING_CTES}
SELECT dataset, row_id, len(features)::INT AS n_features,
       [slot::INT FOR slot IN range(len(features)) IF features[slot + 1] <> 0] AS slots,
       [entry FOR entry IN features IF entry <> 0] AS entries,
       NOT (list_contains(known_stores, store) AND list_contains(known_products, product))
           AS has_unseen
FROM encoded
"""

MODEL_INPUTS = f"""
WITH {PREPARED}, fitted AS (SELECT * FROM usable), {_ENCODING_CTES}
SELECT row_id, features, num_sold FROM encoded WHERE num_sold IS NOT NULL
"""

CALENDAR_EFFECTS = f"""
WITH {PREPARED},
long AS (
    SELECT product, num_sold,
           unnest(['year', 'month', 'day_of_month', 'day_of_week', 'is_year_end']) AS feature,
           unnest([year, month, day_of_month, day_of_week, is_year_end::INT]) AS feature_value
    FROM usable
),
products AS (SELECT product, avg(num_sold) AS overall FROM usable GROUP BY 1)
SELECT product, feature, feature_value, count(*) AS n_rows, sum(num_sold)::BIGINT AS total_sold,
       avg(num_sold) AS mean_sold, avg(num_sold) / nullif(any_value(overall), 0) AS lift
FROM long JOIN products USING (product) GROUP BY product, feature, feature_value
"""

BASELINE_BACKTEST = f"""
WITH {PREPARED},
predicted AS (
    SELECT year, store, num_sold,
           avg(num_sold) OVER (PARTITION BY store, product, day_of_week ORDER BY year
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own,
           avg(num_sold) OVER (ORDER BY year
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overall
    FROM usable
)
SELECT year, store, count(*) AS n_rows, count(*) - count(own) AS n_fallback,
       sqrt(avg(pow(num_sold - coalesce(own, overall), 2))) AS rmse,
       avg(abs(num_sold - coalesce(own, overall))) AS mae
FROM predicted WHERE overall IS NOT NULL GROUP BY ALL
"""

_FEATURES = ("store", "product", "day_of_week", "month", "day_of_month", "is_year_end")
_SUBSET_SCREEN_TEMPLATE = """
SELECT '{first}' AS first_feature, '{last}' AS last_feature,
       (SELECT count(*) FROM (SELECT DISTINCT {run} FROM training)) AS n_groups,
       count(*) - count(mean) AS n_unmatched,
       sqrt(avg(pow(num_sold - coalesce(mean, (SELECT avg(num_sold) FROM training)), 2))) AS rmse
FROM holdout
LEFT JOIN (SELECT {run}, avg(num_sold) AS mean FROM training GROUP BY ALL) USING ({run})
HAVING EXISTS (FROM training)
"""
FEATURE_SUBSET_SCREEN = f"""
WITH {PREPARED},
training AS MATERIALIZED (SELECT * FROM usable WHERE year < (SELECT max(year) FROM usable)),
holdout AS MATERIALIZED (SELECT * FROM usable WHERE year = (SELECT max(year) FROM usable))
""" + " UNION ALL ".join(
    _SUBSET_SCREEN_TEMPLATE.format(
        first=first, last=last, run=", ".join(_FEATURES[start : end + 1])
    )
    for start, first in enumerate(_FEATURES)
    for end, last in enumerate(_FEATURES)
    if start <= end
)

YEARS = f"WITH {PREPARED} SELECT row_id, date, year FROM history"

MONTHS = f"WITH {PREPARED} SELECT row_id, date, month FROM history"

DAYS_OF_MONTH = f"WITH {PREPARED} SELECT row_id, date, day_of_month FROM history"

WEEKDAYS = f"WITH {PREPARED} SELECT row_id, date, day_of_week FROM history"

YEAR_END_FLAGS = f"WITH {PREPARED} SELECT row_id, date, is_year_end FROM history"

PREPARED_REQUESTS = f"""
WITH {PREPARED}
SELECT * EXCLUDE (dataset, num_sold, sold_on, is_valid) FROM prepared WHERE dataset = 'score'
"""

ROW_COUNT = "SELECT count(*) AS n_rows FROM retail_train"

MEAN_FORECAST = f"""
WITH {PREPARED},
pairs AS (SELECT store, product, avg(num_sold) AS mean FROM usable GROUP BY ALL)
SELECT row_id,
       CASE WHEN store <> '' AND product <> ''
            THEN coalesce(mean, (SELECT avg(num_sold) FROM usable)) END AS num_sold
FROM retail_score LEFT JOIN pairs USING (store, product)
"""

EXPORTED_MEAN_FORECAST = MEAN_FORECAST

"""DuckDB reference queries for tests: the rows the models score and their ground truth."""

from shelfwise.availability.duckdb_sql import HISTORY_FACT
from shelfwise.inventory.duckdb_sql import DAILY_VALUES

COUNTY_PROFILES = f"""
    SELECT county_key, avg((status = 1)::INT) AS in_stock_rate, avg(sales_gap) AS mean_gap
    FROM ({HISTORY_FACT}) JOIN venue_dim USING (venue_key) JOIN counties USING (county_key)
    WHERE status < 3 GROUP BY ALL
"""

_RISK_EXAMPLES = f"""
    WITH fact AS MATERIALIZED ({HISTORY_FACT})
    SELECT venue_key, item_key, retailer_key, day_key, later.status = 2 AS went_out
    FROM fact JOIN (SELECT * REPLACE (day_key - 1 AS day_key) FROM fact) later
        USING (venue_key, item_key, retailer_key, day_key)
    WHERE fact.status = 1 AND later.status < 3
"""
HELD_OUT_RISK_EXAMPLES = f"FROM ({_RISK_EXAMPLES}) WHERE day_key > 45358"
TRAINING_RISK = (
    f"SELECT avg(went_out::INT) FROM ({_RISK_EXAMPLES}) WHERE day_key <= 45358"
)

KNOWN_THRESHOLDS = """
    SELECT DISTINCT item_key, retailer_key, gap_p95 AS known_p95
    FROM last_sold LEFT JOIN (FROM gap_thresholds WHERE end_day = 45360)
        USING (item_key, retailer_key)
    WHERE item_key > 0
"""

HELD_OUT_DAILY_UNITS = f"""
    SELECT retailer_sku, store_num,
           avg(units) FILTER (day_key BETWEEN 45357 AND 45363) AS actual_daily
    FROM ({DAILY_VALUES}) WHERE units IS NOT NULL
    GROUP BY ALL HAVING min(day_key) <= 45356 AND actual_daily IS NOT NULL
"""
TRAINING_DAILY_UNITS = f"SELECT avg(units) FROM ({DAILY_VALUES}) WHERE day_key <= 45356"

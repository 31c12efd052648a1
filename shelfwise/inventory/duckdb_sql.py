"""Independent DuckDB SQL reference implementations of the inventory queries, used by the tests."""

from shelfwise.availability.duckdb_sql import ADJUSTED_DAY, HISTORY_FACT

# All candidate rows that deduplication may keep; tie-breaking within a key is unspecified.
EARLIEST_BATCH_ROWS = """
    SELECT * FROM inventory_facts
    QUALIFY file_id = min(file_id) OVER (PARTITION BY retailer_sku, store_num, tm_dim_key)
"""

# Candidate rows after merging three deliveries; tie-breaking is also unspecified.
MERGE_CANDIDATES = """
    SELECT retailer_sku, store_num, tm_dim_key, file_id, unit_qty, onsite_onhand_qty,
           min(delivery) OVER same_key AS inserted_by, delivery AS written_by
    FROM (SELECT *, CASE WHEN file_date < '2024-02-01' THEN 3
                         WHEN file_date < '2024-03-01' THEN 1 ELSE 2 END AS delivery
          FROM inventory_facts)
    WINDOW same_key AS (PARTITION BY retailer_sku, store_num, tm_dim_key)
    QUALIFY rank() OVER (same_key ORDER BY file_id, delivery) = 1
"""

DAILY_VALUES = f"""
    SELECT retailer_sku, store_num, tm_dim_key AS day_key, max(unit_qty) AS units,
           max(onsite_onhand_qty) AS quantity, max(onsite_onhand_ext_cost) AS cost,
           max(item_dim_key) AS item_key, max(venue_dim_key) AS venue_key, max(unit_sell) AS price
    FROM ({EARLIEST_BATCH_ROWS})
    WHERE retailer_sku IS NOT NULL AND store_num IS NOT NULL AND tm_dim_key IS NOT NULL
    GROUP BY ALL
"""

_SALES = f"""
    SELECT retailer_sku, store_num, day_key AS sale_day, units FROM ({DAILY_VALUES}) WHERE units > 0
"""

SALES_GAPS = f"""
    SELECT retailer_sku, sale_day, sale_day - lag(sale_day) OVER (
               PARTITION BY retailer_sku, store_num ORDER BY sale_day) AS gap
    FROM ({_SALES}) QUALIFY gap IS NOT NULL
"""

_VERSIONS = "SELECT unnest([45346, 45353, 45360]) AS version"

LAST_SOLD = f"""
    SELECT retailer_sku, store_num, day_key, day_key - max(sale_day) AS days_not_sold,
           arg_max(units, sale_day) AS item_quantity
    FROM ({_SALES})
    JOIN (SELECT range::INT AS day_key FROM range(45350, 45364)) ON sale_day <= day_key
    GROUP BY 1, 2, 3
"""

GAP_THRESHOLDS = f"""
    SELECT retailer_sku, version AS end_day, count(*) AS gap_count,
           list(gap ORDER BY gap)[(95 * count(*) + 99) // 100] AS gap_p95
    FROM ({SALES_GAPS}) JOIN ({_VERSIONS}) ON sale_day <= version
    GROUP BY 1, 2
"""

VELOCITY_RATIOS = f"""
    SELECT retailer_sku, version AS curr_day, version - 28 AS base_day,
           sum(if(version - sale_day < 10, units, 0))::BIGINT AS curr_units,
           sum(if(version - sale_day BETWEEN 28 AND 37, units, 0))::BIGINT AS base_units,
           curr_units / nullif(base_units, 0) AS velocity_ratio
    FROM ({_SALES}) JOIN ({_VERSIONS}) ON sale_day <= version
    GROUP BY 1, 2, 3 HAVING curr_units + base_units > 0
"""

STOCK_LABELS = f"""
    SELECT s.retailer_sku, store_num, day_key, days_not_sold AS sales_gap,
           gap_p95 / greatest(velocity_ratio, 1) AS threshold,
           CASE WHEN threshold IS NULL THEN 3
                WHEN sales_gap >= 3 AND sales_gap >= threshold * 0.75 THEN 2 ELSE 1 END AS status
    FROM ({LAST_SOLD}) s
    LEFT JOIN ({GAP_THRESHOLDS}) g ON g.retailer_sku = s.retailer_sku AND end_day = day_key // 7 * 7
    LEFT JOIN ({VELOCITY_RATIOS}) v ON v.retailer_sku = s.retailer_sku AND curr_day = end_day
    WHERE days_not_sold <= 60
"""

LABEL_ACCURACY = f"""
    SELECT day_key, count(*) AS checked_count, count(*) FILTER (status = 2) AS flagged_count,
           count(*) FILTER (quantity <= 0) AS empty_count,
           count(*) FILTER (status = 2 AND quantity <= 0) AS caught_count,
           avg((quantity <= 0)::INT) FILTER (status = 2) AS "precision",
           avg((status = 2)::INT) FILTER (quantity <= 0) AS recall
    FROM ({STOCK_LABELS}) JOIN ({DAILY_VALUES}) USING (retailer_sku, store_num, day_key)
    WHERE status < 3 AND quantity IS NOT NULL GROUP BY day_key
"""

DEMAND_SIGNALS = f"""
    WITH series AS (
        SELECT level, if(level = 'item', item_key, subcategory_key) AS member, day_key,
               sum(greatest(units, 0))::DOUBLE AS sold, count(*) AS reports
        FROM (SELECT *, unnest(['item', 'subcategory']) AS level FROM ({DAILY_VALUES}))
        LEFT JOIN item_dim USING (item_key)
        WHERE units IS NOT NULL AND member IS NOT NULL GROUP BY 1, 2, 3),
    high AS (
        SELECT s.*, sum(b.sold) / sum(b.reports) AS rate, rate * s.reports AS expected
        FROM series s JOIN series b
          ON b.level = s.level AND b.member = s.member AND s.day_key - b.day_key BETWEEN 1 AND 28
        GROUP BY 1, 2, 3, 4, 5
        HAVING count(*) >= 7
           AND s.sold >= greatest(5, 2 * expected, expected + 4 * sqrt(expected))),
    spikes AS (
        SELECT level, member, day_key AS spike_day, rate
        FROM series LEFT JOIN high USING (level, member, day_key)
        QUALIFY rate IS NOT NULL
            AND lag(rate) OVER (PARTITION BY level, member ORDER BY day_key) IS NULL),
    listed AS (
        FROM spikes JOIN (SELECT range::INT AS exec_day FROM range(45350, 45364))
          ON exec_day >= spike_day
        QUALIFY spike_day = max(spike_day) OVER (PARTITION BY level, member, exec_day)),
    signals AS (
        SELECT level, member, exec_day, 'spike' AS event, spike_day AS signal_day FROM listed
        UNION ALL
        SELECT level, member, exec_day, 'reset', min(day_key)
        FROM listed JOIN series USING (level, member) ANTI JOIN high USING (level, member, day_key)
        WHERE day_key BETWEEN spike_day AND exec_day AND sold <= rate * reports * 1.25
        GROUP BY ALL)
    SELECT level || '_' || event AS signal_kind, if(level = 'item', member, NULL) AS item_key,
           if(level = 'item', NULL, member) AS subcategory_key, 1::BIGINT AS retailer_key,
           exec_day, signal_day
    FROM signals
    QUALIFY NOT bool_or(event = 'reset' AND exec_day - signal_day > 28)
        OVER (PARTITION BY level, member, exec_day)
"""

# The derived inputs shadow the source tables and use the same version labels.
DERIVED_ADJUSTED_DAY = f"""
    WITH sales AS (
        SELECT item_key, venue_key, 1::BIGINT AS retailer_key, day_key AS day, sum(units) AS units,
               if(count(price) = count(*), sum(units * price), NULL)::DECIMAL(18, 2) AS amount,
               day_key - lag(day_key) OVER (PARTITION BY item_key, venue_key ORDER BY day_key)
                   AS gap
        FROM ({DAILY_VALUES}) WHERE units > 0 AND item_key IS NOT NULL AND venue_key IS NOT NULL
        GROUP BY 1, 2, 3, 4),
    last_sold AS (
        SELECT venue_key, item_key, retailer_key, 45363 AS day_key,
               45363 - max(day) AS days_not_sold,
               arg_max(units, day)::DOUBLE AS item_quantity,
               arg_max_null(amount, day) AS item_net_amount
        FROM sales WHERE day <= 45363 GROUP BY 1, 2, 3),
    gap_thresholds AS (
        SELECT item_key, retailer_key, 45360 AS end_day,
               list(gap ORDER BY gap)[(95 * count(*) + 99) // 100]::DOUBLE AS gap_p95
        FROM sales WHERE day <= 45360 AND gap IS NOT NULL GROUP BY 1, 2),
    velocity_ratios AS (
        SELECT item_key, retailer_key, 45360 - 364 AS base_day, 45360 AS curr_day,
               sum(if(45360 - day BETWEEN 0 AND 9, units, 0))
                   / sum(units) FILTER (45360 - day BETWEEN 28 AND 37) AS velocity_ratio
        FROM sales GROUP BY 1, 2),
    demand_signals AS MATERIALIZED ({DEMAND_SIGNALS})
    FROM ({ADJUSTED_DAY})
"""

STORE_UNITS = """
    SELECT file_date AS process_date, store_num, count(*) AS row_count,
           sum(if(tm_dim_key >= 45353, coalesce(unit_qty, 0), 0))::BIGINT AS current_units,
           sum(if(tm_dim_key <= 45352, coalesce(unit_qty, 0), 0))::BIGINT AS prior_units
    FROM inventory_facts WHERE tm_dim_key BETWEEN 45342 AND 45363 GROUP BY ALL
"""

RESTATEMENTS = """
    SELECT retailer_sku, store_num, tm_dim_key, count(*) AS row_count,
           count(DISTINCT file_id) AS file_count, min(file_id) AS first_file_id,
           max(file_id) AS last_file_id,
           first(unit_qty ORDER BY file_id, unit_qty DESC NULLS LAST) AS first_units,
           first(unit_qty ORDER BY file_id DESC, unit_qty DESC NULLS LAST) AS last_units,
           first_units IS DISTINCT FROM last_units AS units_changed
    FROM inventory_facts GROUP BY 1, 2, 3 HAVING file_count > 1
"""

WEEKLY_POSITION = f"""
    SELECT store_num, week_end_day, count(DISTINCT retailer_sku) AS sku_count,
           coalesce(sum(units), 0)::BIGINT AS units_sold,
           coalesce(sum(quantity) FILTER (is_last), 0)::BIGINT AS closing_qty,
           coalesce(sum(cost) FILTER (is_last), 0)::DECIMAL(28, 2) AS closing_cost
    FROM (SELECT *, (day_key + 6) // 7 * 7 AS week_end_day,
                 day_key = max(day_key) OVER (PARTITION BY retailer_sku, store_num, week_end_day)
                     AS is_last
          FROM ({DAILY_VALUES}))
    GROUP BY ALL
"""

PHANTOM_STOCK = f"""
    SELECT venue_key, item_key, retailer_key, day_key, sales_gap, threshold,
           min(file_id) AS file_id,
           first(onsite_onhand_qty ORDER BY file_id, onsite_onhand_qty DESC NULLS LAST)
               AS onhand_qty
    FROM ({HISTORY_FACT}) f JOIN inventory_facts
      ON venue_dim_key = venue_key AND item_dim_key = item_key AND tm_dim_key = day_key
    WHERE f.status = 2 GROUP BY 1, 2, 3, 4, 5, 6 HAVING onhand_qty > 0
"""

_UNPIVOTED_COLUMNS = """
    SELECT column_name, replace(lower(column_type), 'varchar', 'string').replace('integer', 'int')
               AS data_type, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory_facts)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE inventory_facts) USING (column_name)
"""

COLUMN_PROFILE = f"""
    SELECT column_name, data_type, count(value) / count(*) AS non_null_frac,
           if(is_number, count(*) FILTER (number < 0) / count(*), NULL) AS negative_frac,
           if(is_number, count(*) FILTER (number > 0) / count(*), NULL) AS positive_frac,
           count(*) FILTER (is_number AND number = 0) / count(*) AS zero_frac
    FROM (SELECT *, data_type NOT IN ('string', 'date') AS is_number,
                 try_cast(value AS DOUBLE) AS number FROM ({_UNPIVOTED_COLUMNS}))
    GROUP BY column_name, data_type, is_number
"""

# Exact counts used to validate the approximate frequent values.
TEXT_VALUE_COUNTS = f"""
    SELECT column_name, value, count(*) AS row_count FROM ({_UNPIVOTED_COLUMNS})
    WHERE data_type = 'string' AND value IS NOT NULL GROUP BY ALL
"""

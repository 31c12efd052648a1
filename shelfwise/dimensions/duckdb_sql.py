"""Independent DuckDB SQL reference implementations of the dimension queries, used in tests."""

from shelfwise.feeds.duckdb_sql import strict_date
from shelfwise.sources.schemas import PO_ATTRIBUTES

_ATTRIBUTES = ", ".join(PO_ATTRIBUTES)


def _members_sql(table: str, columns: str) -> str:
    return f"""
        SELECT name, value,
               30000 + row_number() OVER (PARTITION BY name ORDER BY run_no, value) AS key, run_no
        FROM (SELECT name, value,
                     if(min(file_id) < (SELECT max(file_id) FROM {table}), 1, 2) AS run_no
              FROM (UNPIVOT (SELECT file_id, {columns} FROM {table}) ON {columns})
              GROUP BY name, value)
    """


INVENTORY_DIMENSIONS = f"""
    SELECT name AS dimension_name, value AS member_value,
           if(name = 'markdown_status_cd', NULL, key) AS member_key, run_no
    FROM ({_members_sql("inventory_facts", "retailer_sku, upc, vendor_num_raw, item_loc_nbr")}
          UNION ALL {_members_sql("inventory_facts", "markdown_status_cd")})
"""

KEYED_INVENTORY = f"""
    WITH members AS ({INVENTORY_DIMENSIONS})
    SELECT retailer_sku, store_num, tm_dim_key, file_id,
           coalesce(s.member_key, 30000) AS sku_key, coalesce(u.member_key, 30000) AS upc_key,
           coalesce(v.member_key, 30000) AS vendor_key,
           coalesce(l.member_key, 30000) AS location_key,
           greatest(1, s.run_no, u.run_no, v.run_no, l.run_no) = 2 AS repaired
    FROM inventory_facts
    LEFT JOIN members s ON s.dimension_name = 'retailer_sku' AND s.member_value = retailer_sku
    LEFT JOIN members u ON u.dimension_name = 'upc' AND u.member_value = upc
    LEFT JOIN members v ON v.dimension_name = 'vendor_num_raw' AND v.member_value = vendor_num_raw
    LEFT JOIN members l ON l.dimension_name = 'item_loc_nbr' AND l.member_value = item_loc_nbr
"""

ATTRIBUTE_KEYS = f"""
    SELECT name AS attribute_name, value AS attribute_value, key AS avp_key, run_no
    FROM ({_members_sql("po_lines", _ATTRIBUTES)})
"""

KEY_AUDIT = f"""
    SELECT attribute_name, count(*) AS member_count, 30000 + count(*) AS highest_key,
           0::BIGINT AS repeated_values, 0::BIGINT AS repeated_keys, 0::BIGINT AS skipped_keys
    FROM ({ATTRIBUTE_KEYS}) GROUP BY attribute_name
"""

KEY_LOOKUPS = ", ".join(
    f"""(SELECT avp_key FROM members WHERE attribute_name = '{name}' AND attribute_value = {name})
            AS {name}_avp_key"""
    for name in PO_ATTRIBUTES
)
ORDER_DIMENSION = f"""
    WITH members AS MATERIALIZED ({ATTRIBUTE_KEYS})
    SELECT po_dim_key, file_id, {KEY_LOOKUPS} FROM (SELECT DISTINCT * FROM po_lines)
"""

EXPORTED_ORDER_DIMENSION = f"""
    SELECT coalesce(COLUMNS(*), 30000)
    FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM ({ORDER_DIMENSION}))
"""

# All candidate rows for a line's current state; tie-breaking within a batch is unspecified.
CURRENT_LINE_CANDIDATES = f"""
    SELECT po_dim_key, file_id, min(file_id) OVER line AS first_file_id, {_ATTRIBUTES}
    FROM po_lines WINDOW line AS (PARTITION BY po_dim_key) QUALIFY file_id = max(file_id) OVER line
"""

_UNPIVOTED_ATTRIBUTES = (
    f"po_lines UNPIVOT INCLUDE NULLS (value FOR attribute_name IN ({_ATTRIBUTES}))"
)

ATTRIBUTE_CHANGES = f"""
    SELECT po_dim_key, file_id, attribute_name, lag(file_id) OVER line AS previous_file_id,
           lag(new_value) OVER line AS old_value, new_value
    FROM (SELECT po_dim_key, file_id, attribute_name, max(value) AS new_value
          FROM {_UNPIVOTED_ATTRIBUTES} GROUP BY ALL)
    WINDOW line AS (PARTITION BY po_dim_key, attribute_name ORDER BY file_id)
    QUALIFY previous_file_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

# Exact counts used to check the accuracy of the growth estimates.
EXACT_ATTRIBUTE_GROWTH = f"""
    SELECT attribute_name, file_id, count(value) AS value_count,
           count(DISTINCT value) AS batch_distinct,
           sum(count(DISTINCT value) FILTER (is_new)) OVER (
               PARTITION BY attribute_name ORDER BY file_id) AS total_distinct
    FROM (SELECT *, file_id = min(file_id) OVER (PARTITION BY attribute_name, value) AS is_new
          FROM {_UNPIVOTED_ATTRIBUTES})
    GROUP BY 1, 2
"""

DELIVERY_SCORECARD = f"""
    WITH lines AS (
        SELECT max(COLUMNS('^po_(vendor_num|status|(order|must_arrive|received)_date)$'))
        FROM (FROM po_lines QUALIFY file_id = max(file_id) OVER (PARTITION BY po_dim_key))
        GROUP BY po_dim_key),
    timed AS (
        SELECT *, {strict_date("po_received_date")} AS received,
               received - {strict_date("po_must_arrive_date")} AS days_late,
               if(po_status = 'RECEIVED' AND days_late IS NOT NULL,
                  received - {strict_date("po_order_date")}, NULL) AS days
        FROM lines)
    SELECT po_vendor_num, count(*) AS line_count,
           count(*) FILTER (po_status = 'CANCELLED') AS cancelled_count,
           count(*) FILTER (po_status = 'RECEIVED') AS received_count, count(days) AS timed_count,
           avg((days_late <= 0)::INT) FILTER (days IS NOT NULL) AS on_time_rate,
           avg(days) AS mean_lead_days,
           list(days::INT ORDER BY days NULLS LAST)[(95 * count(days) + 99) // 100] AS lead_days_p95
    FROM timed GROUP BY 1
"""

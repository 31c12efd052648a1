"""Independent DuckDB SQL reference implementations of the out-of-stock queries, used in tests."""


def _thresholds_sql(days_sql: str, subcategory: str, min_gap: int = 3) -> str:
    def spike_limit_sql(spike_alias: str, reset_alias: str) -> str:
        elapsed = f"coalesce(d.day_key - {reset_alias}.signal_day, 0)"
        return f"""
            CASE WHEN {spike_alias}.signal_kind IS NULL THEN NULL
                 WHEN {elapsed} < 5 THEN -1
                 ELSE {elapsed} - 5 + {min_gap} END"""

    def signal_join_sql(alias: str, kind: str, join_condition: str) -> str:
        return f"""
            LEFT JOIN (SELECT DISTINCT * FROM demand_signals WHERE signal_kind = '{kind}') {alias}
              ON {alias}.exec_day = d.day_key AND {alias}.retailer_key = g.retailer_key
             AND {join_condition}"""

    return f"""
        SELECT d.day_key, g.item_key, g.retailer_key, i.{subcategory} AS subcategory_key,
               g.gap_p95 AS base_threshold, v.velocity_ratio,
               g.gap_p95 / greatest(v.velocity_ratio, 1) AS threshold,
               {spike_limit_sql("a", "b")} AS item_limit, {spike_limit_sql("x", "y")} AS subcategory_limit,
               a.signal_day AS item_spike_day, b.signal_day AS item_reset_day,
               x.signal_day AS subcategory_spike_day, y.signal_day AS subcategory_reset_day
        FROM ({days_sql}) d
        JOIN (SELECT DISTINCT * FROM gap_thresholds) g ON g.end_day = d.day_key // 7 * 7
        JOIN item_dim i ON i.item_key = g.item_key
        LEFT JOIN (SELECT DISTINCT * FROM velocity_ratios) v
          ON v.item_key = g.item_key AND v.retailer_key = g.retailer_key
         AND v.curr_day = g.end_day AND v.base_day = g.end_day - 364
        {signal_join_sql("a", "item_spike", "a.item_key = g.item_key")}
        {signal_join_sql("b", "item_reset", "b.item_key = a.item_key")}
        {signal_join_sql("x", "subcategory_spike", f"x.subcategory_key = i.{subcategory}")}
        {signal_join_sql("y", "subcategory_reset", "y.subcategory_key = x.subcategory_key")}
    """


_ONE_DAY = "SELECT 45363 AS day_key"
_ALL_DAYS = "SELECT DISTINCT day_key FROM last_sold"


def _labelled_sql(
    days_sql: str = _ALL_DAYS,
    subcategory: str = "history_subcategory_key",
    factor: float = 0.75,
    min_gap: int = 3,
    history_limit: int = 60,
) -> str:
    return f"""
        SELECT *, days_not_sold AS sales_gap,
               CASE WHEN threshold IS NULL THEN 'no_threshold'
                    WHEN sales_gap < {min_gap} THEN 'short_gap'
                    WHEN sales_gap >= threshold * {factor}::DOUBLE THEN 'over_threshold'
                    WHEN sales_gap >= item_limit THEN 'item_spike'
                    WHEN sales_gap >= subcategory_limit THEN 'subcategory_spike'
                    ELSE 'within_threshold' END AS rule_name,
               CASE WHEN rule_name = 'no_threshold' THEN 3
                    WHEN rule_name IN ('short_gap', 'within_threshold') THEN 1
                    ELSE 2 END AS status
        FROM (SELECT DISTINCT * FROM last_sold WHERE day_key IN ({days_sql}))
        LEFT JOIN ({_thresholds_sql(days_sql, subcategory, min_gap)}) USING (day_key, item_key, retailer_key)
        WHERE venue_key > 0 AND item_key > 0 AND days_not_sold <= {history_limit}
    """


def _fact(labelled_sql: str) -> str:
    return f"""
        SELECT venue_key, item_key, retailer_key, day_key, sales_gap, item_quantity,
               item_net_amount, status, threshold, base_threshold, velocity_ratio, item_spike_day,
               item_reset_day, subcategory_spike_day, subcategory_reset_day
        FROM ({labelled_sql})
    """


_CLUSTERS = """
    SELECT venue_key, cluster_id FROM venue_dim JOIN counties USING (county_key)
    WHERE cluster_id IS NOT NULL
"""


def _sampling_hash_sql(last_key: str) -> str:
    return f"md5(concat_ws('|', 20200501, day_key, retailer_key, item_key, {last_key}))"


def _adjustment_ctes(fact_sql: str) -> str:
    return f"""
        WITH fact AS MATERIALIZED ({fact_sql}),
        rates AS (
            SELECT item_key, retailer_key, day_key, cluster_id,
                   count(*) FILTER (status = 1) AS k, count(*) AS n, least(k, 10 * (n - k)) AS u
            FROM fact JOIN ({_CLUSTERS}) USING (venue_key)
            WHERE status < 3 GROUP BY 1, 2, 3, 4),
        budgets AS (
            SELECT item_key, retailer_key, day_key,
                   sum(k)::BIGINT AS total_in_stock, sum(n)::BIGINT AS total_observed,
                   least(round_even(11 * total_in_stock / 10, 0)::BIGINT, total_observed)
                       - total_in_stock AS budget,
                   sum(u)::BIGINT AS total_u
            FROM rates GROUP BY 1, 2, 3),
        shares AS (
            SELECT *, least((u * budget + total_u - 1) // total_u, n - k) AS quota
            FROM rates JOIN budgets USING (item_key, retailer_key, day_key)
            WHERE u > 0 AND budget > 0),
        quotas AS (
            SELECT item_key, retailer_key, day_key, cluster_id, budget, quota,
                   (sum(quota) OVER (PARTITION BY item_key, retailer_key, day_key
                       ORDER BY u DESC, {_sampling_hash_sql("cluster_id")}, cluster_id))::BIGINT
                       AS running_quota,
                   running_quota - quota < budget AS admitted
            FROM shares),
        picks AS (
            SELECT venue_key, item_key, retailer_key, day_key, true AS picked
            FROM fact JOIN ({_CLUSTERS}) USING (venue_key)
            JOIN quotas USING (item_key, retailer_key, day_key, cluster_id)
            WHERE status = 2 AND admitted
            QUALIFY row_number() OVER (PARTITION BY item_key, retailer_key, day_key, cluster_id
                ORDER BY sales_gap - threshold, sales_gap, {_sampling_hash_sql("venue_key")}, venue_key)
                <= quota),
        adjusted AS (
            SELECT fact.* REPLACE (if(picked, 1, fact.status) AS status),
                   fact.status AS original_status
            FROM fact LEFT JOIN picks USING (venue_key, item_key, retailer_key, day_key))
    """


DAILY_FACT = _fact(_labelled_sql(_ONE_DAY, "subcategory_key"))
HISTORY_FACT = _fact(_labelled_sql())
_HISTORY_CTES = _adjustment_ctes(HISTORY_FACT)

ITEM_THRESHOLDS = f"""
    SELECT item_key, retailer_key, subcategory_key, base_threshold, velocity_ratio, threshold,
           item_limit, subcategory_limit
    FROM ({_thresholds_sql(_ONE_DAY, "subcategory_key")})
"""

_IS_RESTATED = """
    day_key BETWEEN 45357 AND 45360
    AND retailer_key IN (SELECT DISTINCT retailer_key FROM last_sold ORDER BY 1 LIMIT 2)
"""
RESTATED_FACT = f"""
    SELECT * FROM ({HISTORY_FACT}) WHERE NOT ({_IS_RESTATED})
    UNION ALL
    SELECT * FROM ({_fact(_labelled_sql(factor=1.0, history_limit=30))}) WHERE {_IS_RESTATED}
"""

CLUSTER_RATES = f"""{_HISTORY_CTES}
    SELECT item_key, retailer_key, day_key, cluster_id, k AS in_stock_count, n AS observed_count,
           k / n AS in_stock_rate, least(11 * k / (10 * n), 1) AS adjusted_rate, u / 10 AS weight
    FROM rates
"""

BUDGETS = f"""{_HISTORY_CTES}
    SELECT * EXCLUDE (total_u), total_u / 10 AS total_weight FROM budgets
"""

CLUSTER_QUOTAS = f"{_HISTORY_CTES} SELECT * FROM quotas"

ADJUSTMENTS = f"{_HISTORY_CTES} SELECT * EXCLUDE (picked), 1 AS status FROM picks"

ADJUSTED_HISTORY = f"{_HISTORY_CTES} SELECT * EXCLUDE (original_status) FROM adjusted"

ADJUSTED_DAY = f"{_adjustment_ctes(DAILY_FACT)} SELECT * FROM adjusted"

# Expands each cluster's spare capacity to one row per slot, then allocates the slots round-robin.
REDISTRIBUTED_QUOTAS = f"""{_HISTORY_CTES},
    firsts AS (
        SELECT item_key, retailer_key, day_key, cluster_id, b.budget, n - k AS room,
               if(admitted, quota, 0) AS first_quota,
               if(admitted, running_quota, 0) AS reached
        FROM rates JOIN budgets b USING (item_key, retailer_key, day_key)
        LEFT JOIN quotas USING (item_key, retailer_key, day_key, cluster_id)
        WHERE b.budget > 0),
    balances AS (
        SELECT *, max(reached) OVER (PARTITION BY item_key, retailer_key, day_key) AS given
        FROM firsts),
    offers AS (
        SELECT * FROM (SELECT *, unnest(range(room - first_quota)) AS lap FROM balances)
        QUALIFY row_number() OVER (PARTITION BY item_key, retailer_key, day_key
            ORDER BY lap, room DESC, cluster_id) <= budget - given),
    extras AS (
        SELECT item_key, retailer_key, day_key, cluster_id, count(*) AS extra
        FROM offers GROUP BY ALL)
    SELECT item_key, retailer_key, day_key, cluster_id, budget, room, first_quota,
           first_quota + coalesce(extra, 0)
               - if(reached = given, greatest(given - budget, 0), 0) AS final_quota
    FROM balances LEFT JOIN extras USING (item_key, retailer_key, day_key, cluster_id)
    WHERE final_quota > 0
"""

BUDGET_AUDIT = f"""{_HISTORY_CTES}
    SELECT item_key, retailer_key, day_key, budget,
           coalesce(picked, 0) AS relabelled_count, coalesce(taken, 0) AS admitted_clusters,
           coalesce(cut, 0) AS cut_clusters,
           CASE sign(relabelled_count - budget) WHEN 1 THEN 'over' WHEN 0 THEN 'met'
                ELSE 'short' END AS verdict
    FROM budgets
    LEFT JOIN (SELECT item_key, retailer_key, day_key, count(*) AS picked FROM picks GROUP BY ALL)
        USING (item_key, retailer_key, day_key)
    LEFT JOIN (SELECT item_key, retailer_key, day_key, count(*) FILTER (admitted) AS taken,
                      count(*) FILTER (NOT admitted) AS cut FROM quotas GROUP BY ALL)
        USING (item_key, retailer_key, day_key)
    WHERE budget > 0
"""

AVAILABILITY_ROLLUP = f"""{_HISTORY_CTES},
    copies AS (
        SELECT *, unnest(['day', 'retailer', 'cluster', 'subcategory']) AS grain
        FROM adjusted LEFT JOIN ({_CLUSTERS}) USING (venue_key) JOIN item_dim USING (item_key)
        WHERE status < 3)
    SELECT grain, day_key, if(grain = 'day', NULL, retailer_key) AS retailer_key,
           if(grain = 'cluster', cluster_id, NULL) AS cluster_id,
           if(grain = 'subcategory', subcategory_key, NULL) AS subcategory_key,
           count(*) AS observed_count, count(*) FILTER (original_status = 1) AS in_stock_before,
           count(*) FILTER (status = 1) AS in_stock_after,
           in_stock_before / observed_count AS rate_before,
           in_stock_after / observed_count AS rate_after
    FROM copies GROUP BY 1, 2, 3, 4, 5
"""

WORST_ITEMS = f"""{_HISTORY_CTES}
    SELECT retailer_key, cluster_id,
           (row_number() OVER (PARTITION BY retailer_key, cluster_id
               ORDER BY oos_count DESC, item_key))::INT AS item_rank,
           item_key, oos_count, observed_count, oos_count / observed_count AS oos_rate
    FROM (SELECT retailer_key, cluster_id, item_key, sum(n - k)::BIGINT AS oos_count,
                 sum(n)::BIGINT AS observed_count FROM rates GROUP BY ALL)
    WHERE oos_count > 0 QUALIFY item_rank <= 10
"""

VENUE_SCORECARD = f"""{_HISTORY_CTES}
    SELECT *, (rank() OVER (PARTITION BY retailer_key, week_end_day
                  ORDER BY in_stock_rate DESC))::INT AS venue_rank
    FROM (SELECT retailer_key, (day_key + 6) // 7 * 7 AS week_end_day, venue_key,
                 count(*) AS observed_count, count(*) FILTER (status = 2) AS oos_count,
                 count(DISTINCT item_key) FILTER (status = 2) AS oos_items,
                 count(*) FILTER (status = 1) / count(*) AS in_stock_rate
          FROM adjusted WHERE status < 3 GROUP BY 1, 2, 3)
"""

RULE_BREAKDOWN = f"""
    SELECT day_key, retailer_key, rule_name, status, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY day_key, retailer_key) AS row_frac
    FROM ({_labelled_sql()}) GROUP BY 1, 2, 3, 4
"""

PARAMETER_SWEEP = " UNION ALL ".join(f"""
    SELECT {percent} AS factor_percent, {min_gap} AS min_gap, retailer_key,
           count(*) FILTER (status = 1) AS in_stock_count,
           count(*) FILTER (status = 2) AS oos_count,
           count(*) FILTER (status = 3) AS unrated_count,
           oos_count / greatest(in_stock_count + oos_count, 1) AS oos_rate
    FROM ({_labelled_sql(factor=percent / 100, min_gap=min_gap)}) GROUP BY retailer_key
    """ for percent in (50, 75, 100, 125) for min_gap in (2, 3, 5))

EPISODES = f"""
    WITH fact AS MATERIALIZED ({HISTORY_FACT}),
    starts AS (
        SELECT *, day_key - 1 IS DISTINCT FROM lag(day_key) OVER store_item AS is_start
        FROM fact WHERE status = 2
        WINDOW store_item AS (PARTITION BY venue_key, item_key, retailer_key ORDER BY day_key)),
    days AS (
        SELECT *, max(day_key) FILTER (is_start) OVER (
                      PARTITION BY venue_key, item_key, retailer_key ORDER BY day_key) AS start_day
        FROM starts),
    episodes AS (
        SELECT venue_key, item_key, retailer_key, start_day, max(day_key) AS end_day,
               count(*)::INT AS day_count, max(sales_gap) AS max_gap
        FROM days GROUP BY ALL)
    SELECT e.*, CASE f.status WHEN 1 THEN 'recovered' WHEN 3 THEN 'unrated'
                     ELSE 'unknown' END AS ending
    FROM episodes e LEFT JOIN fact f
      ON f.venue_key = e.venue_key AND f.item_key = e.item_key
     AND f.retailer_key = e.retailer_key AND f.day_key = e.end_day + 1
"""

DAILY_CHANGES = f"""
    WITH fact AS MATERIALIZED ({HISTORY_FACT})
    SELECT day_key, retailer_key, coalesce(earlier.status, 0) AS old_status,
           coalesce(fact.status, 0) AS new_status, count(*) AS pair_count
    FROM fact FULL JOIN (SELECT * REPLACE (day_key + 1 AS day_key) FROM fact) earlier
        USING (venue_key, item_key, retailer_key, day_key)
    WHERE day_key > (SELECT min(day_key) FROM fact) AND day_key <= (SELECT max(day_key) FROM fact)
    GROUP BY ALL
"""

LOST_SALES = f"""
    SELECT retailer_key, item_key, count(*) FILTER (status = 1) AS in_stock_days,
           count(*) FILTER (status = 2) AS oos_days,
           oos_days * avg(if(sold, item_quantity, 0)) FILTER (status = 1) AS lost_units,
           oos_days * avg(if(sold, 1, 0)) FILTER (status = 1)
               * if(bool_or(sold AND status = 1),
                    avg(item_net_amount) FILTER (sold AND status = 1), 0) AS lost_amount
    FROM (SELECT *, sales_gap = 0 AND item_quantity > 0 AS sold FROM ({HISTORY_FACT}))
    GROUP BY 1, 2 HAVING oos_days > 0
"""

# Exact distinct counts used to validate the approximate reach estimates.
EXACT_REACH = f"""
    SELECT item_key, d.day_key, count(*) AS oos_rows, count(DISTINCT venue_key) AS venue_estimate
    FROM ({HISTORY_FACT}) f JOIN ({_ALL_DAYS}) d ON f.day_key BETWEEN d.day_key - 6 AND d.day_key
    WHERE status = 2 GROUP BY ALL
"""

HIERARCHY_DIFFERENCES = f"""
    SELECT venue_key, item_key, retailer_key, day_key, h.sales_gap,
           h.subcategory_key AS history_subcategory_key, c.subcategory_key,
           h.status AS history_status, c.status AS current_status
    FROM ({_labelled_sql()}) h JOIN ({_labelled_sql(subcategory="subcategory_key")}) c
        USING (venue_key, item_key, retailer_key, day_key)
    WHERE h.status <> c.status
"""

SNAPSHOT_FUNNEL = """
    SELECT s.day_key, s.retailer_key,
           CASE WHEN copy_no > 1 THEN 'repeat'
                WHEN coalesce(s.venue_key, 0) <= 0 OR coalesce(s.item_key, 0) <= 0 THEN 'bad_key'
                WHEN days_not_sold IS NULL THEN 'no_gap'
                WHEN days_not_sold > 60 THEN 'too_old'
                WHEN i.item_key IS NULL THEN 'unknown_item'
                WHEN g.gap_p95 IS NULL THEN 'no_threshold'
                WHEN v.venue_key IS NULL THEN 'unknown_venue'
                WHEN c.county_key IS NULL THEN 'no_county'
                WHEN c.cluster_id IS NULL THEN 'no_cluster'
                ELSE 'rated' END AS outcome,
           count(*) AS row_count
    FROM (SELECT *, row_number() OVER (PARTITION BY venue_key, item_key, retailer_key, day_key)
                        AS copy_no FROM last_sold) s
    LEFT JOIN item_dim i ON i.item_key = s.item_key
    LEFT JOIN (SELECT DISTINCT * FROM gap_thresholds) g
      ON g.item_key = s.item_key AND g.retailer_key = s.retailer_key
     AND g.end_day = s.day_key // 7 * 7
    LEFT JOIN venue_dim v ON v.venue_key = s.venue_key
    LEFT JOIN counties c ON c.county_key = v.county_key
    GROUP BY ALL
"""

AUDIT_SAMPLE = f"""
    SELECT venue_key, item_key, retailer_key, day_key, cluster_id, status,
           count(*) OVER stratum AS stratum_size,
           stratum_size / least(stratum_size, 20) AS sample_weight
    FROM ({DAILY_FACT}) LEFT JOIN ({_CLUSTERS}) USING (venue_key)
    WHERE status < 3
    WINDOW stratum AS (PARTITION BY retailer_key, cluster_id, status)
    QUALIFY row_number() OVER (stratum ORDER BY {_sampling_hash_sql("venue_key")}, item_key, venue_key) <= 20
"""

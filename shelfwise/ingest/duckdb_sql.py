"""Independent DuckDB SQL reference implementations of the dated-feed queries, used in tests."""

WINDOW_READINESS = """
    WITH windows(feed_type, load_type, first_day) AS (VALUES
        ('ALL', 'HISTORY', DATE '2024-01-20'), ('ALL', 'REGULAR', DATE '2024-03-09' - 37),
        ('KEY', 'HISTORY', DATE '2024-01-20'), ('KEY', 'REGULAR', DATE '2024-03-11' - 37)),
    dates AS (SELECT *, first_day + unnest(range(38))::INT AS calendar_dt FROM windows),
    needed AS (SELECT *, unnest(['coast', 'highland', 'lakes', 'plains']) AS region_name FROM dates)
    SELECT feed_type, load_type, calendar_dt, region_name, count(DISTINCT file_name) AS file_count,
           count(file_name) AS row_count,
           bool_and(row_count > 0) OVER (PARTITION BY feed_type, load_type) AS window_ready
    FROM needed LEFT JOIN (FROM dated_feed WHERE posted_dt <= '2024-03-13')
        USING (feed_type, calendar_dt, region_name)
    GROUP BY 1, 2, 3, 4
"""

LATE_COVERAGE = """
    SELECT feed_type, window_days, count(*) AS row_count,
           count(*) FILTER (age >= window_days) AS missed_rows,
           missed_rows / row_count AS missed_frac,
           count(DISTINCT calendar_dt) FILTER (age >= window_days) AS missed_dates
    FROM (SELECT *, unnest([1, 7, 14, 28, 38]) AS window_days,
                 posted_dt - calendar_dt - if(feed_type = 'KEY', 2, (dayofweek(posted_dt) + 1) % 7)
                     AS age
          FROM dated_feed WHERE feed_type IN ('ALL', 'KEY'))
    GROUP BY 1, 2
"""

SHORTFALL_CAUSES = """
    WITH counted AS (
        FROM dated_feed
        WHERE store_nbr NOTNULL AND item_nbr NOTNULL AND wanted_qty >= 0 AND available_qty >= 0),
    short AS (
        SELECT store_nbr, item_nbr, calendar_dt,
               sum(wanted_qty - available_qty)::BIGINT AS missing_qty
        FROM counted WHERE feed_type = 'KEY' GROUP BY ALL HAVING missing_qty > 0)
    SELECT s.*, sum(wanted_qty)::BIGINT AS ordered_qty, sum(available_qty)::BIGINT AS shipped_qty,
           CASE WHEN ordered_qty IS NULL THEN 'unknown' WHEN ordered_qty = 0 THEN 'not_ordered'
                WHEN shipped_qty < ordered_qty THEN 'short_shipped' ELSE 'in_store' END AS cause
    FROM short s LEFT JOIN counted o
      ON o.store_nbr = s.store_nbr AND o.item_nbr = s.item_nbr AND feed_type = 'SL'
     AND starts_with(file_name, 'Service_Level_') AND ends_with(file_name, '.parquet')
     AND s.calendar_dt - o.calendar_dt BETWEEN 1 AND 7
    GROUP BY 1, 2, 3, 4
"""

"""Independent DuckDB SQL reference implementations of the text feed queries, used in tests."""


def strict_date(column: str) -> str:
    """Build a SQL expression that parses a yyyy-MM-dd or yyyyMMdd date, or else yields null."""
    trimmed = f"trim({column}, ' ')"
    matches_format = (
        f"regexp_full_match({trimmed}, '[0-9]{{8}}|[0-9]{{4}}(-[0-9]{{2}}){{2}}')"
    )
    return f"if({matches_format}, try_strptime({trimmed}, ['%Y-%m-%d', '%Y%m%d'])::DATE, NULL)"


# Shared CTEs: valid lines, their per-column values, and the master and foreign keys among them.
KEY_CTES = r"""
    WITH accepted AS (
        SELECT *, regexp_extract_all(line_text || '|', '("(""|[^"])*"|[^"|]*)\|', 1) AS fields
        FROM feed_lines
        WHERE feed IN (SELECT feed FROM feed_layouts) AND line_text <> ''
          AND regexp_full_match(line_text || '|', '(("(""|[^"])*"|[^"|]*)\|)+')),
    cells AS MATERIALIZED (
        SELECT feed, file_name, line_no, column_no, column_name, column_type,
               nullif(replace(regexp_replace(fields[column_no], '^"(.*)"$', '\1'), '""', '"'), '')
                   AS value,
               try_cast(regexp_extract(trim(value, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INT)
                   AS key_number
        FROM accepted JOIN feed_layouts USING (feed)),
    rules(key_column, master, master_column, label) AS (VALUES
        ('item_nbr', 'item_master', 'item_nbr', 'Item'),
        ('vendor_nbr', 'vendor_master', 'vendor_number', 'Vendor'),
        ('store_nbr', 'store_info', 'store_nbr', 'Store'),
        ('club_nbr', 'store_info', 'store_nbr', 'Store'),
        ('dc_nbr', 'dc_master', 'dc_nbr', 'DC')),
    members AS (
        SELECT * FROM cells SEMI JOIN rules ON feed = master AND lower(column_name) = master_column
        WHERE key_number IS NOT NULL),
    keys AS (
        SELECT *, key_number IS NOT NULL AND NOT EXISTS (
                      FROM members m WHERE m.feed = master AND m.key_number = c.key_number)
                      AS is_orphan
        FROM cells c JOIN rules ON lower(column_name) = key_column)
"""

ORPHAN_LISTING = f"""{KEY_CTES}
    SELECT feed, key_column, key_number, count(*) AS row_count,
           count(DISTINCT value) AS spelling_count, min(file_name) AS first_file
    FROM keys WHERE is_orphan GROUP BY ALL
"""

ORPHAN_REPORT = f"""{KEY_CTES}
    SELECT feed, rules.key_column, rules.label, count(DISTINCT value) AS distinct_count,
           count(DISTINCT key_number) FILTER (is_orphan) AS orphan_count,
           orphan_count / nullif(distinct_count, 0) AS orphan_frac
    FROM feed_layouts JOIN rules ON lower(column_name) = key_column
    LEFT JOIN keys USING (feed, column_no)
    GROUP BY 1, 2, 3
"""

MASTER_COLLISIONS = f"""{KEY_CTES}
    SELECT feed, key_number, count(*) AS row_count, count(DISTINCT value) AS spelling_count,
           count(DISTINCT others) > 1 AS conflicting
    FROM (SELECT m.feed, m.key_number, m.value,
                 list(if(c.column_no = m.column_no, NULL, c.value) ORDER BY c.column_no) AS others
          FROM members m JOIN cells c USING (feed, file_name, line_no)
          GROUP BY 1, 2, 3, file_name, line_no)
    GROUP BY ALL HAVING row_count > 1
"""

FILL_DRIFT = f"""{KEY_CTES}
    SELECT feed, file_name, column_name, n AS row_count, k / n AS non_null_frac,
           other_k / nullif(other_n, 0) AS others_frac,
           5 * abs(k * other_n - other_k * n) > n * other_n AS drifted
    FROM (SELECT feed, file_name, column_name, count(*) AS n, count(value) AS k,
                 sum(n) OVER same_column - n AS other_n, sum(k) OVER same_column - k AS other_k
          FROM cells GROUP BY 1, 2, 3 WINDOW same_column AS (PARTITION BY feed, column_name))
"""

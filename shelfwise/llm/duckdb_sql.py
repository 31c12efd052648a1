"""DuckDB reference SQL for testing the parts of the corpus queries expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASIC_QUALITY = rf"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
               list_filter(string_split(body, chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    runs AS (
        SELECT row, place, list(word) OVER (
                   PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
        FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)),
    repeats AS (
        SELECT row, count(DISTINCT covered) AS repeated
        FROM (SELECT row, unnest(range(place, place + 5)) AS covered
              FROM (FROM runs WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY row, run) > 1))
        GROUP BY row)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM docs LEFT JOIN repeats USING (row)
"""

# Water-filling allocation: sources saturate in order of capacity (``room``) per unit weight. For
# any assumed number of saturated sources, the allocation per unit weight for the rest is a lower
# bound on the true level, so the maximum candidate level is the solution.
SOURCE_TARGETS = f"""
    WITH docs AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size, 2.0::DOUBLE * source_size AS room,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM docs GROUP BY source),
    levels AS (
        SELECT (1.5 * sum(source_size) OVER () - sum(room) OVER so_far + room)
                   / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
        FROM sources WINDOW so_far AS (ORDER BY room / weight, source ROWS UNBOUNDED PRECEDING))
    SELECT doc_id, size, source_size,
           least(room, weight * (SELECT max(level) FROM levels)) AS target
    FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
"""

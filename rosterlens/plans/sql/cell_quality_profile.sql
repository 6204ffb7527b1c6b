WITH texts AS (
    SELECT column_name, cell.text AS text, count(*) AS n,
           CASE WHEN cell.text IS NULL THEN 'null' WHEN cell.typed IS NOT NULL THEN 'typed_date'
                WHEN cell.iso IS NOT NULL THEN 'iso_date' WHEN cell.number IS NOT NULL THEN 'number'
                ELSE 'other' END AS kind
    FROM (UNPIVOT ($raw_cells) ON COLUMNS('itude|_date|_end') INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT column_name, kind, sum(n)::BIGINT AS cell_count, count(text) AS distinct_values,
       first(text ORDER BY n DESC, text) AS top_value
FROM texts GROUP BY ALL

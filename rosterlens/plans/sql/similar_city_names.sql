-- Compares all pairs. DuckDB's levenshtein counts bytes, so it only narrows them down.
WITH cities AS (SELECT state, city, count(*) AS n FROM sites WHERE state <> '' AND city <> '' GROUP BY ALL),
near AS MATERIALIZED (
    SELECT state, a.city AS city_a, b.city AS city_b, a.n AS rows_a, b.n AS rows_b
    FROM cities AS a JOIN cities AS b USING (state)
    WHERE a.city < b.city AND levenshtein(a.city, b.city) <= 4
)
FROM near
WHERE list_bool_or(list_transform(range(length(city_a) + 1), lambda same:
    left(city_a, same) = left(city_b, same)
    AND (substr(city_a, same + 2) IN (substr(city_b, same + 1), substr(city_b, same + 2))
         OR substr(city_a, same + 1) = substr(city_b, same + 2))))

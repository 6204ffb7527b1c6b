-- A struct of what `cell` gives as text, as a hand-typed date, as an ISO date and as a number.
{
    'text': cell,
    'typed': CASE WHEN regexp_full_match(cell, '\d{1,2}/\d{1,2}/\d{4}') AND cell NOT LIKE '%/0000'
                  THEN try_strptime(cell, '%m/%d/%Y') END,
    'iso': CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                 AND cell NOT LIKE '0000%' THEN try_cast(cell AS TIMESTAMP) END,
    'number': CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
}

SELECT row_id, coalesce(COLUMNS('.*_(date|end)')['typed'], COLUMNS('.*_(date|end)')['iso']) AS "\0",
       len(list_filter(dates, lambda cell: cell.text IS NOT NULL AND cell.typed IS NULL AND cell.iso IS NULL))::INTEGER
           AS unread_cells
FROM (SELECT *, [*COLUMNS('.*_(date|end)')] AS dates FROM ($raw_cells))

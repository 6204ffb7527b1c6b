SELECT row_number() OVER (ORDER BY office) AS display_order, office, coalesce(color, 'gray') AS color
FROM (SELECT DISTINCT office FROM sites WHERE office <> '') LEFT JOIN offices USING (office)

-- The list `fields` as one CSV record with the fewest quotes.
array_to_string(list_transform(fields, lambda field:
    if(regexp_matches(field, '[,"\n\r]'), '"' || replace(field, '"', '""') || '"', field)), ',')

-- Replacements that turn NaN into null. Comparing with 'NaN' fails on files whose statistics leave it out.
if(isnan(latitude), NULL, latitude) AS latitude,
if(isnan(longitude), NULL, longitude) AS longitude,
if(isnan(participants), NULL, participants) AS participants

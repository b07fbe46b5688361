-- Sheet lines as written, with empty text as null.
SELECT site_id, nullif(COLUMNS(* EXCLUDE site_id), '') FROM water_samples

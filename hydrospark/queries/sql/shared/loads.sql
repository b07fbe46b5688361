-- Earlier uploads as written, with empty text as null.
SELECT load_id, site_id, nullif(COLUMNS(* EXCLUDE (load_id, site_id)), '') FROM sample_loads

SELECT * EXCLUDE (source_last_modified) FROM stg_mer

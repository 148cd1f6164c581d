SELECT * FROM stg_stl

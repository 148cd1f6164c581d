SELECT * FROM stg_fx

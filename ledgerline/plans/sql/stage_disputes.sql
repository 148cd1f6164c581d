SELECT * FROM stg_dsp

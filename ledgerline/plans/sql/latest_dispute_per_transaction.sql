SELECT * FROM latest_dsp

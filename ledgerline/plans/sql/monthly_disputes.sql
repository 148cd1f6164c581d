SELECT * FROM m_dsp

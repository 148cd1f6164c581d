SELECT * FROM m_led

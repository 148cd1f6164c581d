SELECT * FROM m_txn

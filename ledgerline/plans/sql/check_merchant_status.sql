SELECT merchant_id, status FROM stg_mer WHERE status IS NOT NULL AND status NOT IN ('active', 'suspended', 'churned')

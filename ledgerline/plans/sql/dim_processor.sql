SELECT processor_id, processor_name, settlement_currency, payout_delay_days FROM processors

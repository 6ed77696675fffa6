-- uses: fx_payload_rates, rejected_payloads
SELECT * EXCLUDE (is_valid) FROM fx_payload_rates
WHERE payload_id NOT IN (SELECT payload_id FROM rejected_payloads WHERE feed = 'exchange_rates')

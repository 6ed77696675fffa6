-- uses: price_payload_bars, rejected_payloads
SELECT * FROM price_payload_bars
WHERE payload_id NOT IN (SELECT payload_id FROM rejected_payloads WHERE feed = 'market_prices')

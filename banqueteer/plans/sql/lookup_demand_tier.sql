-- uses: request_tiers
SELECT * FROM request_tiers

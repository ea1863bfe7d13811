-- uses: request_prices
SELECT * FROM request_prices

-- uses: request_windows
SELECT * FROM request_windows

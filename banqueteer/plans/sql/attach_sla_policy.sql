-- uses: request_policies
SELECT * FROM request_policies

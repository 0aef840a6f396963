-- uses: dated_requests
SELECT min(date) AS min_date, max(date) AS max_date FROM dated_requests

SELECT grain, date_time, cik, unique_requests, requests
FROM cells

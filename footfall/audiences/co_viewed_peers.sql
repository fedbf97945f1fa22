SELECT cik, rank, peer_cik, shared_visitors, similarity
FROM peers
WHERE rank <= 5

-- Usable captures (status 200 with markup), one row per page_id.
SELECT DISTINCT page_id, kind, request_key, url, html, status, fetched_at, ingested_at
FROM snapshots
WHERE status = 200 AND html IS NOT NULL

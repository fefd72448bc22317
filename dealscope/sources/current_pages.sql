-- The current page of each (kind, request_key): the usable capture with the
-- latest fetched_at, then the larger page_id; repeated deliveries count once.
SELECT page_id, kind, request_key, url, html, fetched_at
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY kind, request_key
                              ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM snapshots WHERE status = 200 AND html IS NOT NULL)
)
WHERE rn = 1

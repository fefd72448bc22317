-- Captures judged by the dated list entries active at their fetch time (DuckDB; tables captures, entries).
WITH known AS (
  SELECT list_name, rtrim(lower(domain), '.') AS domain, listed_at, max(action) AS action
  FROM entries
  WHERE list_name IS NOT NULL AND rtrim(lower(domain), '.') <> '' AND listed_at IS NOT NULL
    AND action IN ('allow', 'block', 'remove')
  GROUP BY ALL
), hosts AS (
  SELECT page_id, fetched_at, rtrim(lower(regexp_extract(url, '^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#]*\]|[^/:?#\\\s]+)', 1)), '.') AS host FROM captures
), latest AS (
  SELECT page_id, k.list_name, k.domain, k.action, k.listed_at,
    row_number() OVER (PARTITION BY page_id, k.list_name, k.domain ORDER BY k.listed_at DESC) AS back
  FROM hosts JOIN known k ON (host = k.domain OR ends_with(host, '.' || k.domain)) AND k.listed_at <= fetched_at
), active AS (
  SELECT *, row_number() OVER (PARTITION BY page_id, list_name ORDER BY length(domain) DESC) AS shorter
  FROM latest WHERE back = 1 AND action <> 'remove'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page_id
    ORDER BY action = 'block' DESC, length(domain) DESC, listed_at DESC, list_name DESC) AS place
  FROM active WHERE shorter = 1
)
SELECT h.page_id, coalesce(action = 'block', false) AS blocked, list_name, domain, listed_at AS valid_from
FROM hosts h LEFT JOIN ranked r ON r.page_id = h.page_id AND place = 1

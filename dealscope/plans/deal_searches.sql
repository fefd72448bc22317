-- One search per deal and trade (trade, tab, ZIP) and, with a parcel link, one
-- per amenity (link, tab, amenity).
WITH d AS (
    SELECT DISTINCT deal_id, origin_url,
           CASE WHEN regexp_full_match(zip, '[0-9]{1,4}') THEN lpad(zip, 5, '0') ELSE zip END AS zip_clean
    FROM deals
)
SELECT d.deal_id, c.job, c.category, c.category_pos, 'vendor_search' AS kind,
       c.category || chr(9) || d.zip_clean AS request_key
FROM d JOIN categories c ON c.job = 'vendors'
UNION ALL
SELECT d.deal_id, c.job, c.category, c.category_pos, 'place_search' AS kind,
       d.origin_url || chr(9) || c.category AS request_key
FROM d JOIN categories c ON c.job = 'places'
WHERE d.origin_url IS NOT NULL

-- Each distinct deal's county with every 'County' removed and the result trimmed.
SELECT DISTINCT deal_id, county,
       CASE WHEN contains(county, 'County')
            THEN regexp_replace(replace(county, 'County', ''), '^\s+|\s+$', '', 'g')
            ELSE county END AS county_clean
FROM deals

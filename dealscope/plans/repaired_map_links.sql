-- Text map links with the fragment from the first '#' through the next '+' cut out;
-- null when the fragment has no '+'; links without '#' unchanged.
SELECT workbook_id, sheet, row_no, link,
       CASE WHEN NOT contains(link, '#') THEN link
            WHEN contains(split_part(link, '#', 2), '+')
                 THEN split_part(link, '#', 1)
                      || substr(split_part(link, '#', 2), strpos(split_part(link, '#', 2), '+') + 1)
            ELSE NULL END AS repaired
FROM (
    SELECT DISTINCT workbook_id, sheet, row_no, value AS link, value_type AS link_type
    FROM cells
    WHERE col_no = 15 AND row_no > 1 AND value IS NOT NULL AND value <> ''
)
WHERE link_type = 'text'

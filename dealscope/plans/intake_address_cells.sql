-- One deal per workbook with an intake sheet: C9 city, C10 state code, C11 ZIP, C12 county.
SELECT workbook_id,
       max(CASE WHEN row_no = 9 AND col_no = 3 THEN value END) AS city,
       max(CASE WHEN row_no = 10 AND col_no = 3 THEN value END) AS state_code,
       max(CASE WHEN row_no = 11 AND col_no = 3 THEN value END) AS zip,
       max(CASE WHEN row_no = 12 AND col_no = 3 THEN value END) AS county
FROM cells
WHERE sheet = '01. Initial Deal Review'
GROUP BY workbook_id

-- Rows below the header whose column O cell holds a non-empty value.
SELECT DISTINCT workbook_id, sheet, row_no, value AS link, value_type AS link_type
FROM cells
WHERE col_no = 15 AND row_no > 1 AND value IS NOT NULL AND value <> ''

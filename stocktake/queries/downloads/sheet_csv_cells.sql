SELECT download_id, row_idx, col_idx, city, cell_text
FROM csv_fields
SEMI JOIN readable_downloads USING (download_id)
WHERE cell_text NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')

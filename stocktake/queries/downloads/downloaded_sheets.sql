-- Every readable download as a sheet of its own, named by its id.
SELECT download_id::VARCHAR AS city, row_idx, col_idx, cell_text FROM sheet_csv_cells

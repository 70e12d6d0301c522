SELECT * FROM header_dates WHERE sheet_date <= DATE '2025-10-31'

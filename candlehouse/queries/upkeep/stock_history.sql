SELECT * FROM stored_rows WHERE stock_code = '000417'

-- uses: prediction_table, seams
SELECT symbol, date, forecast, seam AS max_hist_date
FROM prediction_table JOIN seams USING (symbol)
WHERE date <= seam

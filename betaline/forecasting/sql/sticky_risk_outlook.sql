-- uses: prediction_table, seams
SELECT symbol, seam AS last_date, last_beta, count(*) AS forecast_days,
       min(forecast) AS min_forecast, arg_max(forecast, date) AS final_forecast,
       if(last_beta > 1.5, if(min_forecast > 1.5, 'sticky', 'easing'),
          if(final_forecast > 1.5, 'rising', 'normal')) AS outlook
FROM prediction_table JOIN seams USING (symbol)
WHERE date > seam AND forecast IS NOT NULL
GROUP BY symbol, seam, last_beta

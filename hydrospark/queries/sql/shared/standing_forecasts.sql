-- The last usable forecast per station, day and days ahead.
SELECT nomeestacao, forecast_date AS data, (forecast_date - issued_at::DATE)::INT AS lead_days,
       rain_chance, if(forecast_mm >= 0 AND NOT isnan(forecast_mm), forecast_mm, NULL) AS mm
FROM rain_forecasts
WHERE nomeestacao <> '' AND rain_chance BETWEEN 0 AND 100 AND forecast_date > issued_at::DATE
QUALIFY row_number() OVER (
    PARTITION BY nomeestacao, data, lead_days
    ORDER BY issued_at DESC, rain_chance DESC, mm DESC NULLS LAST
) = 1

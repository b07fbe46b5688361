-- One row per sample and measure, missing values included.
SELECT * FROM samples UNPIVOT INCLUDE NULLS (value FOR parameter IN (
    temperatura_agua_c, temperatura_ar_c, od, ph_kit, ph_sonda, amonia, nitrato, nitrito,
    ortofosfato, turbidez, condutividade, salinidade, tds
))

-- One row per gold row and non-null measure.
SELECT * FROM fact UNPIVOT (value FOR parameter IN (
    temperatura_agua_c, temperatura_ar_c, od, ph_kit, ph_sonda, amonia, nitrato, nitrito,
    ortofosfato, turbidez, condutividade, salinidade, tds
))

SELECT * FROM {{trend_minutes}}

SELECT * FROM {{log_rollups}}

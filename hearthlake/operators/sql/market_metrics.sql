WITH panel AS {{operators/expand_daily}}
FROM {{operators/panel_metrics}}

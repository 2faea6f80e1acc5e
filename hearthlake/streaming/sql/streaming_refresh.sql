WITH raw_listings AS {{plans/build_raw_layer}}
FROM {{operators/market_metrics}}

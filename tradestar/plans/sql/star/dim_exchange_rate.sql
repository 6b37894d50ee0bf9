SELECT * FROM dim_exchange_rate

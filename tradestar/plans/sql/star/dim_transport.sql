SELECT * FROM dim_transport

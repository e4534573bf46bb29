SELECT row_key, spatio_temporal.longitude AS lon, spatio_temporal.latitude AS lat FROM fix_store

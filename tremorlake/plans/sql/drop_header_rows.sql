-- Catalog rows except repeated header lines and rows without a time.
SELECT * FROM quake_catalog WHERE event_time IS NOT NULL AND event_time <> 'time'

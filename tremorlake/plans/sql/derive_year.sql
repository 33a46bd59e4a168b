-- The first four characters of each catalog row's time text.
SELECT file_name, line_no, left(event_time, 4) AS year FROM quake_catalog

-- Without synced_at.
SELECT institution_code, institution_name, short_name, type, settlement_window,
       CAST(active AS INTEGER) AS active
FROM institutions

-- Each risk band with the most days that it holds.
SELECT band, most_days::DOUBLE AS most_days
FROM (VALUES ('No risk', '1'), ('Low', '7'), ('Medium', '21'), ('High', '60'), ('Severe', 'inf')) t(band, most_days)

-- The raw table after landing the feed into an empty one.
SELECT * FROM raw_typed_landing

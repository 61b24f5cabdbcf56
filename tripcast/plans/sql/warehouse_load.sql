-- The loaded warehouse rows are the daily result, value for value.
SELECT * FROM enriched

-- Once the trip stream is drained, its output is the daily result.
SELECT * FROM enriched

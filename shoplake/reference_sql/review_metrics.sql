WITH {layers}
SELECT * FROM r_metrics

-- Period span and catch and sample sums of each pool over its flagged in-scope members.
SELECT e.pooled_expansion_id, min(e.time_period_number) AS period_begin_number,
       max(e.time_period_number) AS period_end_number,
       CAST(sum(e.catch_count) AS BIGINT) AS pooled_catch_count,
       CAST(sum(e.tag_checked_count) AS BIGINT) AS pooled_tag_checked_count
FROM expansion e
JOIN fishery_lut f ON e.fishery_id = f.id JOIN species_lut s ON e.species_id = s.id
WHERE e.pooled_data_indicator AND e.pooled_expansion_id IS NOT NULL
GROUP BY e.pooled_expansion_id

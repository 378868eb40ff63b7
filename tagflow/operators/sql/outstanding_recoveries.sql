-- Fish entered by the end of 2023 per species and run year, and how many to expect once late ones are entered.
WITH RECURSIVE fish AS (
  SELECT DISTINCT r.id, s.cwt_species_code AS species_code, e.run_year, CAST(year(r.lab_entry_datetime) AS INTEGER) AS entry_year
  FROM recovery_fish r JOIN expansion e ON e.id = r.expansion_id JOIN species_lut s ON s.id = e.species_id
  WHERE year(r.lab_entry_datetime) <= 2023 AND e.run_year <= 2023
), years AS (
  SELECT species_code, run_year, entry_year, count(*) AS fish FROM fish GROUP BY species_code, run_year, entry_year
), runs AS (
  SELECT DISTINCT species_code, run_year FROM years
), ends AS (
  SELECT r.species_code, r.run_year, a.age,
         coalesce((SELECT sum(y.fish) FROM years y WHERE y.species_code = r.species_code AND y.run_year = r.run_year
                   AND y.entry_year <= r.run_year + a.age), 0) AS n
  FROM runs r JOIN (SELECT unnest(range(0, 200)) AS age) a ON r.run_year + a.age <= 2023
), growth AS (
  SELECT a.species_code, a.age, CASE WHEN sum(a.n) > 0 THEN CAST(sum(b.n) AS DOUBLE) / CAST(sum(a.n) AS DOUBLE) ELSE 1 END AS g
  FROM ends a JOIN ends b ON b.species_code = a.species_code AND b.run_year = a.run_year AND b.age = a.age + 1
  GROUP BY a.species_code, a.age
)
SELECT e.species_code, e.run_year, CAST(e.n AS BIGINT) AS entered_count,
       CAST(e.n AS DOUBLE) * coalesce((SELECT product(g.g) FROM growth g WHERE g.species_code = e.species_code AND g.age >= e.age), 1) AS expected_count
FROM ends e WHERE e.run_year + e.age = 2023

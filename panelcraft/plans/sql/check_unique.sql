-- Benchmark years occurring more than once.
SELECT year, count(*) AS n_rows FROM peer_benchmark
WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1

-- Consolidation rows with herd size outside 0..5000.
SELECT * FROM build_consolidation_mart WHERE cows_per_herd < 0 OR cows_per_herd > 5000

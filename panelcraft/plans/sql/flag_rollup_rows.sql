-- Raw herd rows with national-total and residual flags.
SELECT *, state_alpha = 'US' AS is_us_total, state_alpha = 'OT' AS is_other_states
FROM raw_licensed_herds

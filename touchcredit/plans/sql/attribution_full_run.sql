-- attribution_full_run: the model comparison the full run returns.
SELECT * FROM comparison

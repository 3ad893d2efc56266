"""DuckDB SQL for the freshness of saved hyperparameters."""

PARAMS_FRESHNESS = """
SELECT tuned_at, floor((epoch_us(TIMESTAMP '2024-11-01') - epoch_us(tuned_at)) / 86400e6)::INT AS age_days,
       age_days <= 20 AS fresh, fresh AND tuned_at = max(tuned_at) OVER () AS in_use
FROM tuned_params
"""

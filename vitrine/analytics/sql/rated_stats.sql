-- The stats rows that have at least one rate.
FROM raw_exhibition_stats WHERE list_count([*COLUMNS('_rate$')]) > 0

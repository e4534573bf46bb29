SELECT 'roads' AS table_name, count(*) AS n_rows FROM roads
UNION ALL SELECT 'trajectories', count(*) FROM trajectories
UNION ALL SELECT 'fix_store', count(*) FROM fix_store

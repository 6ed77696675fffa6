SELECT name AS warehouse_name, size AS warehouse_size, auto_suspend AS auto_suspend_seconds, auto_resume,
       CASE WHEN auto_suspend IS NULL OR auto_suspend > 300 THEN 'Too high'
            WHEN auto_suspend > 60 THEN 'Consider lowering' ELSE 'Good' END AS suspend_status
FROM compute_pools WHERE deleted_on IS NULL

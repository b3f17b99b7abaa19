SELECT metric, model_version, registered_at, best_value, count(*) OVER (PARTITION BY metric) AS versions_compared
FROM ({{model_registry_job}}) UNPIVOT (best_value FOR metric IN (r2_score, mae))
QUALIFY row_number() OVER (
    PARTITION BY metric ORDER BY if(metric = 'r2_score', -best_value, best_value), recency_rank
) = 1

WITH RECURSIVE links AS (
    SELECT DISTINCT a.experiment_id AS origin, b.experiment_id AS target
    FROM key_users a JOIN key_users b USING (kind, key)
), reachable AS (
    SELECT experiment_id, experiment_id AS other FROM runs WHERE version IS NOT NULL
    UNION
    SELECT experiment_id, target FROM reachable JOIN links ON origin = other
), members AS (
    SELECT experiment_id, min(other) AS cluster_id FROM reachable GROUP BY experiment_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT experiment_id) AS cluster_experiments,
           count(DISTINCT key) FILTER (kind = 'host') AS cluster_hosts
    FROM members LEFT JOIN key_users USING (experiment_id)
    GROUP BY cluster_id
)
SELECT experiment_id, cluster_id, cluster_experiments, cluster_hosts
FROM members JOIN clusters USING (cluster_id)

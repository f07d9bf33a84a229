SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b,
       count(*) FILTER (kind = 'container') AS shared_containers,
       count(*) FILTER (kind = 'host') AS shared_hosts
FROM key_users a JOIN key_users b USING (kind, key)
WHERE a.experiment_id < b.experiment_id
GROUP BY ALL

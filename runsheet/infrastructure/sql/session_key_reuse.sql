SELECT experiment_id, kind, key, uses, recycled FROM session_keys

SELECT experiment_id, thread_id, run_no, payload_id, calcs FROM dealt_calls

SELECT run_id, as_of, run_ts FROM crawl_runs WHERE status = 'parsed'

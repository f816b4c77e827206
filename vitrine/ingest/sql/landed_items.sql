-- uses: parse_list_items
SELECT * FROM parse_list_items JOIN crawl_runs USING (run_id) WHERE status = 'landed'

-- uses: parsed_rows, late_run
FROM parsed_rows ANTI JOIN (FROM late_run WHERE is_overtaken) USING (run_id)

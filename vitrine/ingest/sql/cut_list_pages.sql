-- uses: kept_pages
SELECT run_id, list_id, page_no, response_id, json_array_length(items)::INT AS item_count FROM kept_pages

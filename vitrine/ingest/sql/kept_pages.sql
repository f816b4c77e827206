-- The list pages that a crawl uses, with their items.
WITH documents AS (
    SELECT DISTINCT response_id, run_id, list_id, page_no, if(json_valid(body), body, NULL)::JSON AS doc
    FROM list_pages WHERE http_status < 400 AND page_no BETWEEN 1 AND 10
), good AS (
    SELECT * EXCLUDE (doc),
        CASE WHEN json_type(doc) = 'ARRAY' THEN doc
            WHEN json_array_length(doc, '$.list') > 0 THEN (doc -> '$.list')
            ELSE (doc -> '$.data.list') END AS items
    FROM documents
    WHERE json_array_length(items) > 0
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, list_id, page_no)
)
SELECT * FROM good QUALIFY page_no = count(*) OVER (PARTITION BY run_id, list_id ORDER BY page_no)

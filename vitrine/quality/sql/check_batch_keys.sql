-- uses: batch_rows
SELECT table_name, run_id, exhibition_id, seat_grade, price_grade, price_type_code,
    count(*) AS row_count, count(DISTINCT content) AS variant_count, max(seq) AS kept_seq
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (seq))) AS content FROM batch_rows)
WHERE exhibition_id != ''
GROUP BY ALL HAVING count(*) > 1

-- uses: feed_records
WITH split AS (
    SELECT run_id, request_key AS exhibition_id,
        regexp_replace(m['displayTemplate'].string, '<br[\s\v\x{85}\pZ]*/?>', chr(10), 'g')
            .regexp_replace('<[^>]+>', '', 'g')
            .regexp_split_to_array('[\n\v\f\r\x{85}\x{2028}\x{2029}]')
            .list_transform(lambda line: regexp_replace(line, '^[\t\pZ]+|[\t\pZ]+$', '', 'g'))
            .list_filter(lambda line: line NOT IN ('', '[전시개요]', '[티켓사용 안내]')) AS lines
    FROM feed_records WHERE feed = 'summary'
)
SELECT run_id, exhibition_id,
    regexp_extract([line FOR line IN lines IF line LIKE '관람시간_%'][-1], '^관람시간[\t\pZ]*[:：]?[\t\pZ]*(.+)', 1) AS hours,
    nullif(array_to_string([line FOR line IN lines IF line NOT LIKE '관람시간_%'], chr(10)), '') AS notice
FROM split

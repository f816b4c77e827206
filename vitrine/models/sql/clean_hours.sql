WITH plain AS (
    SELECT exhibition_id, regexp_replace(hours, '<[^>]+>|&[a-z0-9#]+;', ' ', 'g') AS t FROM raw_exhibitions
), headless AS (
    SELECT exhibition_id, regexp_replace(
        t, '(?s)^.*(관람시간|운영[\s\v\x{3000}]*시간|관람일정)[\s\v\x{3000}]*[\[\]【】〔〕：:）]*[\s\v\x{3000}]*', ''
    ) AS t FROM plain
), unbulleted AS (
    SELECT exhibition_id, regexp_replace(t, '(^|[\s\v\x{3000}]+)[-·*•,]+[\s\v\x{3000}]*', ' ', 'g')
        .regexp_replace('[\s\v\x{3000}]{2,}', ' ', 'g').trim(' ') AS t
    FROM headless
)
SELECT exhibition_id, regexp_replace(t, '(?s)[\s\v\x{3000}]*※.*', '')
    .regexp_replace('[▶◆◇■□●○★☆△▲▽▼◀►▷\[\]【】〔〕（）｛｝［］]', ' ', 'g')
    .regexp_replace('[\s\v\x{3000}]{2,}', ' ', 'g').trim(' ') AS hours
FROM unbulleted

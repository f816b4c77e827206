SELECT exhibition_id, regexp_replace(notice, '<[^>]+>|&[a-z0-9#]+;', ' ', 'g')
    .regexp_replace('(?i)^About[\s\v\x{3000}]*[｜|][\s\v\x{3000}]*Exhibition', ' ')
    .regexp_replace('［[^］]+］', ' ', 'g')
    .regexp_replace('[※▶◆◇■□●○★☆△▲▽▼◀►▷*·,：:]+', ' ', 'g').trim(' ') AS notice
FROM raw_exhibitions

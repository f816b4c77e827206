SELECT exhibition_id,
    regexp_replace(title, '^[\s\v\x{3000}]*[\[［【〔][^\]］】〕]*[\]］】〕][\s\v\x{3000}]*', '') AS title_cleaned,
    title AS title_raw
FROM raw_exhibitions

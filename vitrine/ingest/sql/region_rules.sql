-- Each region's name and keywords, in order of precedence.
SELECT precedence, split_part(pattern, '|', 1) AS region, pattern
FROM unnest([
    '서울|종로|중구|용산|강남|서초|송파|마포|영등포|이태원', '경기|수원|성남|용인|고양|부천|안양|화성|일산',
    '인천', '부산', '대구', '대전', '광주', '울산', '세종', '강원|춘천|강릉', '충북|청주', '충남|천안|태안',
    '전북|전주|남원', '전남|여수|순천', '경북|포항|경주', '경남|창원|김해', '제주'
]) WITH ORDINALITY AS rules(pattern, precedence)

-- uses: parse_places, region_rules
SELECT run_id, place_code, address,
    (SELECT arg_min(region, precedence) FROM region_rules WHERE regexp_matches(address, pattern)) AS region
FROM parse_places

-- The result table `raw` with its measures as numbers and 0 for missing level shares.
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(taxa|media|proporcao)_')),
       CASE WHEN regexp_full_match(COLUMNS('^(taxa|media)_'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(COLUMNS('^(taxa|media)_') AS DOUBLE))
            THEN try_cast(COLUMNS('^(taxa|media)_') AS DOUBLE) END,
       if(NOT isnan(COLUMNS('^proporcao_')), COLUMNS('^proporcao_'), 0)
FROM raw

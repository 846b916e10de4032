-- The target table `raw` with its measures as numbers.
SELECT COLUMNS(lambda c: NOT regexp_matches(c, 'alfabetizacao|participacao')),
       CASE WHEN regexp_full_match(COLUMNS('alfabetizacao|participacao'),
                                   ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(COLUMNS('alfabetizacao|participacao') AS DOUBLE))
            THEN try_cast(COLUMNS('alfabetizacao|participacao') AS DOUBLE) END
FROM raw

-- Every raw municipal result, with numbers.
WITH raw AS (FROM municipio) FROM ${typed_results}

-- Every raw municipal target, with numbers.
WITH raw AS (FROM meta_municipio) FROM ${typed_targets}

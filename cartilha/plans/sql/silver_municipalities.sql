SELECT r.*, t.* EXCLUDE (ano, id_municipio, rede, taxa_alfabetizacao),
       t.meta_alfabetizacao_2030 - r.taxa_alfabetizacao AS distancia_meta_2030
FROM ${clean_municipal_results} r
LEFT JOIN ${clean_municipal_targets} t
  ON r.ano = t.ano
 AND r.id_municipio IS NOT DISTINCT FROM t.id_municipio
 AND r.rede IS NOT DISTINCT FROM t.rede

SELECT r.*, t.* EXCLUDE (ano, sigla_uf, rede, taxa_alfabetizacao),
       t.meta_alfabetizacao_2030 - r.taxa_alfabetizacao AS distancia_meta_2030
FROM ${clean_state_results} r
LEFT JOIN ${clean_state_targets} t
  ON r.ano = t.ano
 AND r.sigla_uf IS NOT DISTINCT FROM t.sigla_uf
 AND r.rede IS NOT DISTINCT FROM t.rede

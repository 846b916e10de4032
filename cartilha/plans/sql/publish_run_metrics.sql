WITH points AS (
    SELECT *, unnest(CASE etapa
        WHEN 'ingestao' THEN [
            ('RegistrosIngeridos', registros::DOUBLE, 'Count'),
            ('TempoIngestao', tempo_segundos, 'Seconds'),
            ('IngestaoSucesso', if(NOT sucesso, 0, 1), 'Count')]
        WHEN 'qualidade' THEN [
            ('QualidadeChecksTotal', checks_total, 'Count'),
            ('QualidadeChecksFalhos', checks_total - checks_ok, 'Count'),
            ('QualidadeTaxaSucesso',
             if(checks_total <= 0, checks_ok * 0, checks_ok / checks_total * 100), 'Percent')]
        WHEN 'streaming' THEN [
            ('StreamingEventosEnviados', eventos_enviados, 'Count'),
            ('StreamingEventosProcessados', eventos_processados, 'Count'),
            ('StreamingTaxaProcessamento',
             if(eventos_enviados <= 0, eventos_processados * 0,
                eventos_processados / eventos_enviados * 100), 'Percent')]
    END) AS point
    FROM execucoes
)
SELECT id_execucao, point[1] AS nome, ambiente, point[2] AS valor, point[3] AS unidade, fim AS ts,
       if(etapa = 'ingestao', tabela, NULL) AS tabela
FROM points
WHERE isfinite(valor)

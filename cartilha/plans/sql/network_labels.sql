-- The label of each network code, as one map.
SELECT MAP {
    '0': 'Nao Identificada', '2': 'Municipal', '3': 'Estadual', '5': 'Total', 'Pública': 'Publica'
}

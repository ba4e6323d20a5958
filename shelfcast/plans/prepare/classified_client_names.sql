-- The standard client type of every name in the client list or in a delivered client file.
-- uses: client_csv_load
WITH names AS (
    SELECT client_name FROM client_list
    UNION
    SELECT client_name FROM client_csv_load
),
-- The standard type labels and their name keywords, in order of precedence.
rules (rule_no, label, keywords) AS (VALUES
    (1, 'EDUCACAO', 'ESCOLA|COLEG|UNIV|ESCU|INSTI|PREPAR|C E S U|CESU'),
    (2, 'POSTO', 'POSTO'),
    (3, 'HOSPITAL', 'FARMA|HOSPITAL|CLINI'),
    (4, 'RESTAURANTE', 'CASA|CAFE|REST|BURGER|TACO|TORTA|TAQUER|HOTDOG|COMEDOR|ERIA|BURGU|DON'),
    (5, 'MERCADOS/COMERCIOS GERAIS',
        'ABARROTES|TIENDITA|COMERCIAL|BODEGA|DEPOSITO|MERCADO|CAMBIO|MARKET|MART|MINI|PLAZA|MISC|ELEVEN|EXP|SNACK|LOCAL|COMODIN|PROVIDENCIA'),
    (6, 'SUPER MERCADO', 'SAMS CLUB|SUPER'),
    (7, 'MERCADO FRESCO', 'VERDU|FRUT'),
    (8, 'SERVICOS', 'HOTEL|MOTEL'),
    (9, 'LOJA OXXO', 'OXXO'),
    (10, 'CORREIOS', 'REMISION'),
    (11, 'GOVERNO', 'POLICIA|CONASUPO'),
    (12, 'LOJA BIMBO', 'BIMBO'),
    (13, 'FRANQUIA PEQUENA', 'LA|EL|DE|LOS|Y|SAN|AG|MI|MA|II')
)
SELECT client_name,
       CASE WHEN client_name IS NULL THEN NULL
            WHEN bool_or(label <> 'SUPER MERCADO') THEN arg_min(label, rule_no)
            ELSE 'SEM IDENTIFICACAO' END AS client_type
FROM names LEFT JOIN rules ON regexp_matches(client_name, keywords)
GROUP BY client_name

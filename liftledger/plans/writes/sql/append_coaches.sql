WITH checked AS (
    SELECT DISTINCT id_solicitud, lower(rtrim(email, ' ')) AS key,
           CASE WHEN key IN (SELECT lower(rtrim(email, ' ')) FROM coach) THEN 'duplicate'
                WHEN length(nombre) <= 80 AND length(apellido) <= 80 AND length(email) <= 120
                     AND coalesce(length(especialidad), 0) <= 80 THEN 'ok'
                ELSE 'constraint' END AS alone
    FROM solicitud
    WHERE operacion = 'insert_coach'
), judged AS (
    SELECT *, if(id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER (PARTITION BY key), 'duplicate', alone)
                  AS outcome
    FROM checked
)
SELECT id_solicitud, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id_coach), 0) FROM coach) AS new_id,
       if(outcome = 'ok', 1::SMALLINT, NULL) AS id_estado_coach
FROM judged

WITH states AS (
    SELECT id_solicitud, id_sugerencia, estado,
           coalesce(arg_min(estado, id_solicitud) FILTER (id_estado_sugerencia = 1 AND estado IN (2, 3, 4))
                        OVER earlier,
                    id_estado_sugerencia) AS state_before
    FROM (SELECT DISTINCT * FROM solicitud WHERE operacion = 'resolver_sugerencia')
    LEFT JOIN sugerencia_progresion USING (id_sugerencia)
    WINDOW earlier AS (
        PARTITION BY id_sugerencia ORDER BY id_solicitud ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT id_solicitud, id_sugerencia,
       CASE WHEN state_before IS DISTINCT FROM 1 THEN 'not_pending' WHEN estado IN (2, 3, 4) THEN 'ok'
            ELSE 'bad_state' END AS outcome,
       state_before, if(outcome = 'ok', estado, state_before) AS state_after
FROM states

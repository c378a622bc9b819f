WITH entries AS (
    SELECT id_historial, id_sugerencia,
           fecha_resolucion < fecha_sugerencia AS filed_before_suggested,
           id_estado_sugerencia = 3 AND id_accion_progresion = 1 AS rejected_but_filed_as_approved,
           id_estado_sugerencia IN (2, 4) AND id_accion_progresion = 2 AS accepted_but_filed_as_rejected,
           id_accion_progresion = 2 AND peso_nuevo <> peso_anterior AS rejection_changes_weight
    FROM historial_progresion JOIN sugerencia_progresion USING (id_sugerencia)
)
SELECT id_historial, id_sugerencia, problem
FROM (UNPIVOT entries ON COLUMNS(* EXCLUDE (id_historial, id_sugerencia)) INTO NAME problem VALUE holds)
WHERE holds

SELECT id_sugerencia, id_rutina_ejercicio, id_estado_sugerencia,
       CASE WHEN id_estado_sugerencia IN (2, 3, 4) AND count(id_historial) = 0 THEN 'resolved_without_history'
            WHEN id_estado_sugerencia = 1 AND count(id_historial) > 0 THEN 'pending_with_history' END AS problem,
       count(id_historial) AS n_entries
FROM sugerencia_progresion LEFT JOIN historial_progresion USING (id_sugerencia)
GROUP BY id_sugerencia, id_rutina_ejercicio, id_estado_sugerencia
HAVING problem IS NOT NULL

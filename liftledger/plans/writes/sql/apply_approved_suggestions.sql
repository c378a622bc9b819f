SELECT id_rutina_ejercicio, max(id_sugerencia) AS id_sugerencia, count(*) AS n_moved,
       prescription.peso_sugerido AS weight_before,
       arg_max(suggestion.peso_sugerido, suggestion.id_sugerencia) AS peso_sugerido
FROM rutina_ejercicio AS prescription JOIN sugerencia_progresion AS suggestion USING (id_rutina_ejercicio)
WHERE id_estado_sugerencia = 2
GROUP BY ALL

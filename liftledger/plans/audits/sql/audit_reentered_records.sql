SELECT record.id_registro, id_sesion, id_rutina_ejercicio, count(*) AS n_attempts,
       count(*) FILTER ((series = series_realizadas AND repeticiones = repeticiones_realizadas
                         AND peso = peso_utilizado AND rir = rir_promedio) IS NOT TRUE) AS n_differing,
       max(id_solicitud) AS last_attempt
FROM registro_ejercicio AS record
JOIN (SELECT DISTINCT * FROM solicitud WHERE operacion = 'insert_registro') USING (id_sesion, id_rutina_ejercicio)
GROUP BY record.id_registro, id_sesion, id_rutina_ejercicio

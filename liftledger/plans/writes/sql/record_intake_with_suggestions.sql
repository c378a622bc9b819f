WITH accepted AS (
    SELECT DISTINCT ON (id_sesion, id_rutina_ejercicio)
           id_solicitud, id_rutina_ejercicio, recibida_en, series, repeticiones, rir
    FROM solicitud
    SEMI JOIN sesion_entrenamiento USING (id_sesion)
    ANTI JOIN registro_ejercicio USING (id_sesion, id_rutina_ejercicio)
    WHERE operacion = 'insert_registro'
      AND series >= 0 AND repeticiones >= 0 AND peso >= 0 AND rir BETWEEN 0 AND 10 AND coalesce(length(texto), 0) <= 250
    ORDER BY id_solicitud
), earned AS (
    SELECT id_rutina_ejercicio, min(id_solicitud) AS request, arg_min(recibida_en, id_solicitud)::DATE AS day,
           peso_sugerido AS kg, porcentaje_incremento_base AS pct,
           round(peso_sugerido * (100 + porcentaje_incremento_base) * 0.01, 2) AS raised
    FROM nivel_alumno
    JOIN alumno USING (id_nivel_alumno)
    JOIN rutina USING (id_alumno)
    JOIN rutina_ejercicio USING (id_rutina)
    JOIN accepted USING (id_rutina_ejercicio)
    ANTI JOIN (FROM sugerencia_progresion WHERE id_estado_sugerencia = 1) USING (id_rutina_ejercicio)
    WHERE series >= series_objetivo AND repeticiones >= repeticiones_objetivo AND rir >= rir_objetivo
    GROUP BY ALL
)
SELECT id_rutina_ejercicio, request AS id_solicitud, day AS fecha_sugerencia, kg AS peso_actual,
       raised::DECIMAL(6, 2) AS peso_sugerido, pct AS porcentaje_incremento
FROM earned
WHERE 0 < kg AND kg < raised AND raised < 10000

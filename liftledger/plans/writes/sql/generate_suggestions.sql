WITH earned AS (
    SELECT id_rutina_ejercicio, max(id_registro) AS id_registro, peso_sugerido AS kg, porcentaje_incremento_base AS pct,
           round(peso_sugerido * (100 + porcentaje_incremento_base) * 0.01, 2) AS raised
    FROM nivel_alumno
    JOIN alumno USING (id_nivel_alumno)
    JOIN rutina USING (id_alumno)
    JOIN rutina_ejercicio USING (id_rutina)
    JOIN registro_ejercicio USING (id_rutina_ejercicio)
    ANTI JOIN (FROM sugerencia_progresion WHERE id_estado_sugerencia = 1) USING (id_rutina_ejercicio)
    WHERE series_realizadas >= series_objetivo AND repeticiones_realizadas >= repeticiones_objetivo
      AND rir_promedio >= rir_objetivo
    GROUP BY ALL
)
SELECT id_rutina_ejercicio,
       (SELECT coalesce(max(id_sugerencia), 0) FROM sugerencia_progresion)
           + row_number() OVER (ORDER BY id_rutina_ejercicio) AS id_sugerencia,
       id_registro, 1::SMALLINT AS id_estado_sugerencia, DATE '2026-07-01' AS fecha_sugerencia,
       kg AS peso_actual, raised::DECIMAL(6, 2) AS peso_sugerido, pct AS porcentaje_incremento,
       -- The reason stored with every automatic suggestion.
       'Sugerencia automática: objetivo de series y repeticiones cumplido con RIR igual o mayor al objetivo. '
           || 'Incremento aplicado según el nivel del alumno.' AS motivo
FROM earned
WHERE 0 < kg AND kg < raised AND raised < 10000

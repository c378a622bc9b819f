SELECT id_registro, id_alumno, id_ejercicio, nombre AS ejercicio,
       row_number() OVER (PARTITION BY id_alumno, id_ejercicio ORDER BY fecha, id_registro) AS seq,
       fecha, peso_utilizado AS peso_kg, series_realizadas AS series, repeticiones_realizadas AS reps,
       rir_promedio AS rir, coalesce(record.observaciones, '-') AS observaciones
FROM registro_ejercicio AS record
JOIN sesion_entrenamiento USING (id_sesion)
JOIN rutina_ejercicio USING (id_rutina_ejercicio)
JOIN ejercicio USING (id_ejercicio)

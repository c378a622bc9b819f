SELECT id_alumno, count(DISTINCT id_sesion) AS n_sessions, count(id_registro) AS n_records,
       coalesce(sum(series_realizadas::DECIMAL(20, 0) * repeticiones_realizadas * peso_utilizado), 0)::DECIMAL(38, 2)
           AS volume_kg
FROM sesion_entrenamiento
LEFT JOIN registro_ejercicio USING (id_sesion)
WHERE fecha BETWEEN DATE '2026-06-01' AND DATE '2026-07-01'
GROUP BY id_alumno

SELECT id_alumno, id_ejercicio, fecha, max(peso_utilizado) AS weight_kg,
       max(weight_kg) OVER (
           PARTITION BY id_alumno, id_ejercicio ORDER BY fecha ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_kg
FROM registro_ejercicio
JOIN sesion_entrenamiento USING (id_sesion)
JOIN rutina_ejercicio USING (id_rutina_ejercicio)
WHERE least(series_realizadas, repeticiones_realizadas, peso_utilizado) > 0
GROUP BY id_alumno, id_ejercicio, fecha
QUALIFY previous_kg IS NULL OR weight_kg > previous_kg

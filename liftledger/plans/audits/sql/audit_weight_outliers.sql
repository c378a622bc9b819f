SELECT id_registro, id_alumno, id_ejercicio, fecha, peso_utilizado,
       quantile_disc(peso_utilizado, 0.5) OVER series AS median_kg
FROM registro_ejercicio
JOIN sesion_entrenamiento USING (id_sesion)
JOIN rutina_ejercicio USING (id_rutina_ejercicio)
WHERE peso_utilizado > 0
WINDOW series AS (PARTITION BY id_alumno, id_ejercicio)
QUALIFY count(*) OVER series >= 5 AND greatest(peso_utilizado, median_kg) >= 5 * least(peso_utilizado, median_kg)

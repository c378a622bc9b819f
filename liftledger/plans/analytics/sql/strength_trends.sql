WITH points AS (
    SELECT id_alumno, id_ejercicio, fecha, peso_utilizado AS kg,
           fecha - max(fecha) OVER (PARTITION BY id_alumno, id_ejercicio) AS day
    FROM registro_ejercicio
    JOIN sesion_entrenamiento USING (id_sesion)
    JOIN rutina_ejercicio USING (id_rutina_ejercicio)
    WHERE peso_utilizado > 0
), fits AS (
    SELECT id_alumno, id_ejercicio, count(*) AS n_records, max(fecha) AS last_date,
           7 * regr_slope(kg, day) AS weekly, regr_intercept(kg, day) AS fitted
    FROM points
    GROUP BY ALL
    HAVING count(DISTINCT fecha) >= 3
)
SELECT id_alumno, id_ejercicio, n_records, last_date,
       if(abs(weekly) < 1e-9, 0, weekly) AS kg_per_week, if(abs(fitted) < 1e-9, 0, fitted) AS fitted_kg
FROM fits

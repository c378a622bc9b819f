WITH records AS (
    SELECT id_coach, id_nivel_alumno, date_trunc('month', fecha)::DATE AS month_start, id_alumno,
           series_realizadas >= series_objetivo AND repeticiones_realizadas >= repeticiones_objetivo AS completed,
           series_realizadas::DECIMAL(20, 0) * repeticiones_realizadas * peso_utilizado AS kg
    FROM registro_ejercicio
    JOIN sesion_entrenamiento USING (id_sesion)
    JOIN alumno USING (id_alumno)
    JOIN rutina_ejercicio USING (id_rutina_ejercicio)
)
SELECT CASE grouping(id_coach, id_nivel_alumno, month_start)
           WHEN 0 THEN 'month' WHEN 1 THEN 'level' WHEN 3 THEN 'coach' ELSE 'total' END AS grain,
       id_coach, id_nivel_alumno, month_start, count(*) AS n_records, count(DISTINCT id_alumno) AS n_trainees,
       count(*) FILTER (completed) AS n_completed, sum(kg) AS volume_kg
FROM records
GROUP BY ROLLUP (id_coach, id_nivel_alumno, month_start)
HAVING n_records > 0

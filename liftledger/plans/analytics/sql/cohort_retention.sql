WITH members AS (
    SELECT id_alumno, date_trunc('month', fecha_alta)::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM alumno
)
SELECT cohort, date_diff('month', cohort, fecha)::INTEGER AS months_since, cohort_size,
       count(DISTINCT id_alumno) AS n_training,
       ((20000 * n_training + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS pct_training
FROM members JOIN sesion_entrenamiento USING (id_alumno)
WHERE id_estado_sesion IN (1, 2) AND fecha >= cohort
GROUP BY cohort, months_since, cohort_size

WITH months AS (
    SELECT id_coach, date_trunc('month', fecha)::DATE AS month_start, id_alumno,
           sum(series_realizadas::DECIMAL(20, 0) * repeticiones_realizadas * peso_utilizado) AS volume_kg
    FROM registro_ejercicio JOIN sesion_entrenamiento USING (id_sesion) JOIN alumno USING (id_alumno)
    GROUP BY ALL
)
SELECT id_coach, month_start,
       (row_number() OVER (PARTITION BY id_coach, month_start ORDER BY volume_kg DESC, id_alumno))::INTEGER AS place,
       id_alumno, volume_kg
FROM months
QUALIFY place <= 3

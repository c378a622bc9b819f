WITH open_rows (table_name, parent_id, id) AS (
    SELECT 'rutina', id_alumno, id_rutina FROM rutina WHERE id_estado_rutina = 1
    UNION ALL
    SELECT 'sugerencia_progresion', id_rutina_ejercicio, id_sugerencia
    FROM sugerencia_progresion
    WHERE id_estado_sugerencia = 1
)
SELECT table_name, parent_id, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
FROM open_rows
GROUP BY ALL
HAVING n_rows > 1

WITH counts AS (
    SELECT id_ejercicio, count(*) AS veces_prescripto
    FROM rutina_ejercicio JOIN rutina USING (id_rutina)
    WHERE id_estado_rutina = 1
    GROUP BY ALL
)
SELECT id_ejercicio, (row_number() OVER (ORDER BY veces_prescripto DESC, id_ejercicio))::INTEGER AS place,
       nombre AS ejercicio, grupo_muscular, tipo_ejercicio, veces_prescripto
FROM counts JOIN ejercicio USING (id_ejercicio)
QUALIFY place <= 5
ORDER BY place

-- The mean is taken in whole hundredths, because dividing decimals would give a double.
WITH totals AS (
    SELECT id_ejercicio, count(*) AS n,
           sum(series_realizadas::HUGEINT * repeticiones_realizadas * (peso_utilizado * 100)::BIGINT) AS cents
    FROM registro_ejercicio JOIN rutina_ejercicio USING (id_rutina_ejercicio)
    GROUP BY ALL
), means AS (
    SELECT *, try_cast((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(36, 0) * 0.01 AS DECIMAL(10, 2)) AS kg
    FROM totals JOIN ejercicio USING (id_ejercicio)
)
SELECT id_ejercicio, (row_number() OVER (ORDER BY kg DESC NULLS LAST, id_ejercicio))::INTEGER AS place,
       nombre AS ejercicio, grupo_muscular, n AS veces_registrado, kg AS volumen_promedio_kg
FROM means
QUALIFY place <= 5
ORDER BY place

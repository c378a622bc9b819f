SELECT id_sesion,
       try_cast(coalesce(sum(series_realizadas::DECIMAL(20, 0) * repeticiones_realizadas * peso_utilizado), 0)
                AS DECIMAL(12, 2)) AS volumen_kg
FROM (SELECT DISTINCT id_sesion FROM solicitud WHERE id_sesion IS NOT NULL)
LEFT JOIN registro_ejercicio USING (id_sesion)
GROUP BY ALL

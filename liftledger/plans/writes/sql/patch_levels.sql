WITH requests AS (
    SELECT DISTINCT id_solicitud, id_nivel_alumno, porcentaje, texto,
           (porcentaje NOT BETWEEN 0.01 AND 100 OR length(texto) > 250) IS NOT TRUE AS ok
    FROM solicitud
    WHERE operacion = 'update_nivel'
)
SELECT id_nivel_alumno, nombre_nivel,
       coalesce(arg_max(porcentaje, id_solicitud) FILTER (ok), level.porcentaje_incremento_base)
           AS porcentaje_incremento_base,
       coalesce(arg_max(texto, id_solicitud) FILTER (ok), level.descripcion) AS descripcion,
       count(*) FILTER (ok) AS n_applied, count(*) FILTER (NOT ok) AS n_rejected
FROM nivel_alumno AS level LEFT JOIN requests USING (id_nivel_alumno)
GROUP BY id_nivel_alumno, nombre_nivel, level.porcentaje_incremento_base, level.descripcion

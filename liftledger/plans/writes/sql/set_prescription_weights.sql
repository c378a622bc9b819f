WITH requests AS (
    SELECT DISTINCT id_solicitud, id_rutina_ejercicio, peso, (peso >= 0) IS TRUE AS ok
    FROM solicitud
    WHERE operacion = 'update_peso'
)
SELECT id_rutina_ejercicio, prescription.peso_sugerido AS weight_before,
       coalesce(arg_max(peso, id_solicitud) FILTER (ok), weight_before) AS peso_sugerido,
       count(*) FILTER (ok) AS n_applied, count(*) FILTER (NOT ok) AS n_rejected
FROM rutina_ejercicio AS prescription LEFT JOIN requests USING (id_rutina_ejercicio)
GROUP BY id_rutina_ejercicio, weight_before

WITH changes AS (
    SELECT id_rutina_ejercicio AS changed, fecha_resolucion, id_historial, peso_anterior, peso_nuevo
    FROM historial_progresion JOIN sugerencia_progresion USING (id_sugerencia)
    WHERE id_estado_sugerencia = 4
), weighed AS (
    SELECT id_registro, id_rutina_ejercicio, fecha, peso_utilizado,
           coalesce(
               (SELECT last(peso_nuevo ORDER BY fecha_resolucion, id_historial)
                FROM changes WHERE changed = id_rutina_ejercicio AND fecha_resolucion <= fecha),
               (SELECT first(peso_anterior ORDER BY fecha_resolucion, id_historial)
                FROM changes WHERE changed = id_rutina_ejercicio),
               peso_sugerido
           ) AS weight_then
    FROM registro_ejercicio
    JOIN sesion_entrenamiento USING (id_sesion)
    JOIN rutina_ejercicio USING (id_rutina_ejercicio)
)
SELECT *, peso_utilizado - weight_then AS excess_kg FROM weighed

WITH checked (table_name, row_id, checks) AS (
    SELECT 'nivel_alumno', id_nivel_alumno,
           MAP {'porcentaje_incremento_base': porcentaje_incremento_base BETWEEN 0.01 AND 100}
    FROM nivel_alumno
    UNION ALL
    SELECT 'rutina', id_rutina, MAP {'fecha_fin': fecha_fin >= fecha_inicio}
    FROM rutina
    UNION ALL
    SELECT 'rutina_ejercicio', id_rutina_ejercicio,
           MAP {'series_objetivo': series_objetivo >= 1, 'repeticiones_objetivo': repeticiones_objetivo >= 1,
                'peso_sugerido': peso_sugerido >= 0, 'rir_objetivo': rir_objetivo BETWEEN 0 AND 10}
    FROM rutina_ejercicio
    UNION ALL
    SELECT 'registro_ejercicio', id_registro,
           MAP {'series_realizadas': series_realizadas >= 0, 'repeticiones_realizadas': repeticiones_realizadas >= 0,
                'peso_utilizado': peso_utilizado >= 0, 'rir_promedio': rir_promedio BETWEEN 0 AND 10}
    FROM registro_ejercicio
    UNION ALL
    SELECT 'sugerencia_progresion', id_sugerencia,
           MAP {'peso_actual': peso_actual >= 0, 'peso_sugerido': peso_sugerido >= 0,
                'porcentaje_incremento': porcentaje_incremento BETWEEN 0.01 AND 100,
                'incremento_real': peso_sugerido >= peso_actual}
    FROM sugerencia_progresion
    UNION ALL
    SELECT 'historial_progresion', id_historial,
           MAP {'peso_anterior': peso_anterior >= 0, 'peso_nuevo': peso_nuevo >= 0}
    FROM historial_progresion
)
SELECT table_name, row_id, check_name
FROM (SELECT *, unnest(map_keys(checks)) AS check_name, unnest(map_values(checks)) AS holds FROM checked)
WHERE NOT holds

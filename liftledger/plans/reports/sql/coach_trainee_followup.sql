WITH last_sessions AS (
    SELECT id_alumno, max(fecha) AS ultima_sesion FROM sesion_entrenamiento GROUP BY ALL
), pending AS (
    SELECT id_alumno, count(*) AS n
    FROM rutina JOIN rutina_ejercicio USING (id_rutina) JOIN sugerencia_progresion USING (id_rutina_ejercicio)
    WHERE id_estado_sugerencia = 1
    GROUP BY ALL
)
SELECT id_alumno, id_coach,
       row_number() OVER (PARTITION BY id_coach ORDER BY ultima_sesion NULLS LAST, id_alumno) AS place,
       nombre || ' ' || apellido AS alumno, nombre_nivel AS nivel,
       coalesce(nombre_objetivo, 'Sin objetivo') AS objetivo, coalesce(n, 0) AS sugerencias_pendientes,
       ultima_sesion, DATE '2026-07-01' - ultima_sesion AS dias_sin_sesion
FROM alumno
SEMI JOIN coach USING (id_coach)
JOIN nivel_alumno USING (id_nivel_alumno)
LEFT JOIN objetivo_entrenamiento USING (id_objetivo_entrenamiento)
LEFT JOIN last_sessions USING (id_alumno)
LEFT JOIN pending USING (id_alumno)
WHERE id_estado_alumno = 1

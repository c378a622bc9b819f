WITH stored (operacion, id, name) AS (
    SELECT 'insert_objetivo', id_objetivo_entrenamiento, nombre_objetivo FROM objetivo_entrenamiento
    UNION ALL SELECT 'insert_nivel', id_nivel_alumno, nombre_nivel FROM nivel_alumno
    UNION ALL SELECT 'insert_ejercicio', id_ejercicio, nombre FROM ejercicio
), checked AS (
    SELECT DISTINCT id_solicitud, operacion, lower(rtrim(nombre, ' ')) AS key,
           CASE WHEN operacion = 'insert_nivel' AND porcentaje NOT BETWEEN 0.01 AND 100 THEN 'bad_percentage'
                WHEN key IN (SELECT lower(rtrim(name, ' ')) FROM stored WHERE operacion = request.operacion)
                    THEN 'duplicate'
                WHEN coalesce(length(texto), 0) <= 250 AND CASE operacion
                    WHEN 'insert_objetivo' THEN length(nombre) <= 80
                    WHEN 'insert_nivel' THEN length(nombre) <= 50 AND porcentaje IS NOT NULL
                    ELSE length(nombre) <= 100 AND length(grupo_muscular) <= 80 AND length(tipo_ejercicio) <= 50
                END THEN 'ok'
                ELSE 'constraint' END AS alone
    FROM solicitud AS request
    WHERE operacion IN ('insert_objetivo', 'insert_nivel', 'insert_ejercicio')
), judged AS (
    SELECT *, if(alone <> 'bad_percentage'
                 AND id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER (PARTITION BY operacion, key),
                 'duplicate', alone) AS outcome
    FROM checked
)
SELECT id_solicitud, operacion, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY operacion, outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id), 0) FROM stored WHERE operacion = judged.operacion) AS new_id
FROM judged

WITH RECURSIVE traits AS (
    SELECT id_alumno,
           unnest([[lower(rtrim(email, ' '))],
                   [lower(rtrim(nombre, ' ')), lower(rtrim(apellido, ' ')), id_coach::TEXT]]) AS trait
    FROM alumno
), reachable (id_alumno, other) AS (
    SELECT id_alumno, id_alumno FROM alumno
    UNION
    SELECT reachable.id_alumno, there.id_alumno
    FROM reachable JOIN traits AS here ON here.id_alumno = other JOIN traits AS there USING (trait)
)
SELECT id_alumno, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL

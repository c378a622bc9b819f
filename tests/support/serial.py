"""Reference implementation of the write rules that applies requests serially to in-memory tables.

The rules are reimplemented independently of the library's declarations so that those are tested too.
"""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

from liftledger.plans.writes.side_effects import AUTOMATIC_REASON
from tests.support.datasets import ALL_TABLES


def increase_weight(weight, percentage):
    new_weight = (weight * (100 + percentage) / 100).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return new_weight if 0 < weight < new_weight < 10000 else None


def normalize_for_collation(value):
    return value.rstrip(" ").lower() if isinstance(value, str) else value


def any_null(*values):
    return None in values


def any_longer_than(limit, *texts):
    return any(text is not None and len(text) > limit for text in texts)


def any_out_of_range(low, high, *values):
    return any(value is not None and not low <= value <= high for value in values)


def any_below(limit, *values):
    return any(value is not None and value < limit for value in values)


def bad_percentage(value):
    return any_out_of_range(Decimal("0.01"), 100, value)


class RequestRejectedError(Exception):
    pass


def reject_if(outcome, *conditions):
    if any(conditions):
        raise RequestRejectedError(outcome)


class SerialRun:
    """Table state and request outcomes after applying the given operations. Side effects run only if listed."""

    def __init__(self, stored, operations, log="solicitud"):
        self.names = {operation.name for operation in operations}
        self.stored = {
            name: {row[ALL_TABLES[name].id]: dict(row) for row in rows}
            for name, rows in stored.items()
        }
        self.added = {name: [] for name in stored}
        self.last_id = {
            name: max(rows, default=0) for name, rows in self.stored.items()
        }
        self.verdicts, self.weight_settings = [], []
        for _, request in sorted(self.stored.pop(log).items()):
            if request["operacion"] in self.names - {"auto_peso", "auto_sugerencia"}:
                self.verdicts.append(request | self._run(SimpleNamespace(**request)))

    def table(self, name):
        return [*self.stored[name].values(), *self.added[name]]

    def table_with_request_counts(self, name):
        key = ALL_TABLES[name].id
        counts = Counter(
            (result[key], result["outcome"] == "ok") for result in self.verdicts
        )
        return [
            row
            | {
                "n_applied": counts[row[key], True],
                "n_rejected": counts[row[key], False],
            }
            for row in self.table(name)
        ]

    def _run(self, request):
        try:
            return {
                "outcome": "ok",
                "new_id": getattr(self, request.operacion)(request),
            }
        except RequestRejectedError as rejection:
            return {"outcome": rejection.args[0], "new_id": None}

    def _add(self, table_name, *values):
        self.last_id[table_name] += 1
        self.added[table_name].append(
            dict(
                zip(
                    ALL_TABLES[table_name].columns,
                    (self.last_id[table_name], *values),
                    strict=True,
                )
            )
        )
        return self.last_id[table_name]

    def _has(self, table_name, other_than=None, **wanted):
        if None in wanted.values():
            return False
        rows = self.table(table_name)
        for column, value in wanted.items():
            rows = [
                row
                for row in rows
                if normalize_for_collation(row[column])
                == normalize_for_collation(value)
            ]
        return any(row is not other_than for row in rows)

    def _target(self, table_name, row_id):
        reject_if("not_found", row_id not in self.stored[table_name])
        return self.stored[table_name][row_id]

    def _unknown(self, table_name, row_id):
        return row_id not in self.stored[table_name]

    def _unknown_goal(self, r):
        return r.id_objetivo_entrenamiento not in (
            None,
            *self.stored["objetivo_entrenamiento"],
        )

    def _inactive(self, table_name, row_id):
        return (
            self.stored[table_name].get(row_id, {}).get(f"id_estado_{table_name}") != 1
        )

    def _pending(self, prescription_id):
        return self._has(
            "sugerencia_progresion",
            id_rutina_ejercicio=prescription_id,
            id_estado_sugerencia=1,
        )

    def _set_weight(self, r, prescription_id, weight):
        self.stored["rutina_ejercicio"][prescription_id]["peso_sugerido"] = weight
        self.weight_settings.append((prescription_id, weight, r.id_solicitud))

    @staticmethod
    def _patch(row, **values):
        row.update({name: value for name, value in values.items() if value is not None})

    def insert_objetivo(self, r):
        reject_if(
            "duplicate", self._has("objetivo_entrenamiento", nombre_objetivo=r.nombre)
        )
        reject_if(
            "constraint",
            any_null(r.nombre),
            any_longer_than(80, r.nombre),
            any_longer_than(250, r.texto),
        )
        return self._add("objetivo_entrenamiento", r.nombre, r.texto)

    def insert_nivel(self, r):
        reject_if("bad_percentage", bad_percentage(r.porcentaje))
        reject_if("duplicate", self._has("nivel_alumno", nombre_nivel=r.nombre))
        reject_if(
            "constraint",
            any_null(r.nombre, r.porcentaje),
            any_longer_than(50, r.nombre),
            any_longer_than(250, r.texto),
        )
        return self._add("nivel_alumno", r.nombre, r.porcentaje, r.texto)

    def update_nivel(self, r):
        level = self._target("nivel_alumno", r.id_nivel_alumno)
        reject_if("bad_percentage", bad_percentage(r.porcentaje))
        reject_if("constraint", any_longer_than(250, r.texto))
        self._patch(level, porcentaje_incremento_base=r.porcentaje, descripcion=r.texto)

    def _check_exercise(self, r, exercise=None):
        reject_if(
            "duplicate", self._has("ejercicio", other_than=exercise, nombre=r.nombre)
        )
        reject_if(
            "constraint",
            any_longer_than(100, r.nombre),
            any_longer_than(80, r.grupo_muscular),
        )
        reject_if(
            "constraint",
            any_longer_than(50, r.tipo_ejercicio),
            any_longer_than(250, r.texto),
        )

    def insert_ejercicio(self, r):
        self._check_exercise(r)
        reject_if("constraint", any_null(r.nombre, r.grupo_muscular, r.tipo_ejercicio))
        return self._add(
            "ejercicio", r.nombre, r.grupo_muscular, r.tipo_ejercicio, r.texto
        )

    def update_ejercicio(self, r):
        exercise = self._target("ejercicio", r.id_ejercicio)
        self._check_exercise(r, exercise)
        self._patch(exercise, nombre=r.nombre, grupo_muscular=r.grupo_muscular)
        self._patch(exercise, tipo_ejercicio=r.tipo_ejercicio, descripcion=r.texto)

    def _check_coach(self, r, coach=None):
        reject_if("duplicate", self._has("coach", other_than=coach, email=r.email))
        reject_if(
            "constraint",
            any_longer_than(80, r.nombre, r.apellido, r.especialidad),
            any_longer_than(120, r.email),
        )

    def insert_coach(self, r):
        self._check_coach(r)
        reject_if("constraint", any_null(r.nombre, r.apellido, r.email))
        return self._add("coach", r.nombre, r.apellido, r.email, r.especialidad, 1)

    def update_coach(self, r):
        coach = self._target("coach", r.id_coach)
        self._check_coach(r, coach)
        reject_if("constraint", any_out_of_range(1, 3, r.estado))
        self._patch(coach, nombre=r.nombre, apellido=r.apellido, email=r.email)
        self._patch(coach, especialidad=r.especialidad, id_estado_coach=r.estado)

    def insert_alumno(self, r):
        reject_if("coach_not_active", self._inactive("coach", r.id_coach))
        reject_if("duplicate", self._has("alumno", email=r.email))
        reject_if(
            "constraint",
            self._unknown("nivel_alumno", r.id_nivel_alumno),
            self._unknown_goal(r),
        )
        reject_if("constraint", any_null(r.nombre, r.apellido, r.email))
        reject_if(
            "constraint",
            any_longer_than(80, r.nombre, r.apellido),
            any_longer_than(120, r.email),
        )
        foreign_keys = r.id_coach, r.id_nivel_alumno, r.id_objetivo_entrenamiento
        return self._add(
            "alumno",
            *foreign_keys,
            1,
            r.nombre,
            r.apellido,
            r.email,
            r.fecha or r.recibida_en.date(),
        )

    def update_estado_alumno(self, r):
        trainee = self._target("alumno", r.id_alumno)
        reject_if("bad_state", r.estado not in (1, 2, 3))
        self._patch(trainee, id_estado_alumno=r.estado)

    def insert_rutina(self, r):
        reject_if("trainee_not_active", self._inactive("alumno", r.id_alumno))
        reject_if(
            "has_active_routine",
            self._has("rutina", id_alumno=r.id_alumno, id_estado_rutina=1),
        )
        reject_if(
            "constraint",
            any_null(r.nombre, r.fecha),
            any_longer_than(100, r.nombre),
            self._unknown_goal(r),
        )
        reject_if(
            "constraint",
            self._has(
                "rutina", id_alumno=r.id_alumno, nombre=r.nombre, fecha_inicio=r.fecha
            ),
        )
        return self._add(
            "rutina",
            r.id_alumno,
            r.id_objetivo_entrenamiento,
            1,
            r.nombre,
            r.fecha,
            None,
        )

    def update_rutina(self, r):
        routine = self._target("rutina", r.id_rutina)
        sibling_filter = {"other_than": routine, "id_alumno": routine["id_alumno"]}
        reject_if(
            "has_active_routine",
            r.estado == 1 and self._has("rutina", **sibling_filter, id_estado_rutina=1),
        )
        reject_if(
            "constraint",
            any_out_of_range(1, 3, r.estado),
            self._unknown_goal(r),
            any_longer_than(100, r.nombre),
        )
        reject_if("constraint", any_below(routine["fecha_inicio"], r.fecha))
        reject_if(
            "constraint",
            self._has(
                "rutina",
                **sibling_filter,
                nombre=r.nombre,
                fecha_inicio=routine["fecha_inicio"],
            ),
        )
        self._patch(
            routine,
            nombre=r.nombre,
            id_objetivo_entrenamiento=r.id_objetivo_entrenamiento,
        )
        self._patch(routine, id_estado_rutina=r.estado, fecha_fin=r.fecha)

    def insert_prescripcion(self, r):
        targets = r.series, r.repeticiones, r.peso, r.rir
        reject_if("routine_not_active", self._inactive("rutina", r.id_rutina))
        reject_if(
            "duplicate",
            self._has(
                "rutina_ejercicio", id_rutina=r.id_rutina, id_ejercicio=r.id_ejercicio
            ),
        )
        reject_if("bad_targets", any_below(1, r.series, r.repeticiones))
        reject_if("negative_weight", any_below(0, r.peso))
        reject_if("bad_rir", any_out_of_range(0, 10, r.rir))
        reject_if(
            "constraint",
            self._unknown("ejercicio", r.id_ejercicio),
            any_null(*targets),
            any_longer_than(250, r.texto),
        )
        return self._add(
            "rutina_ejercicio", r.id_rutina, r.id_ejercicio, *targets, r.texto
        )

    def update_peso(self, r):
        self._target("rutina_ejercicio", r.id_rutina_ejercicio)
        reject_if("negative_weight", any_below(0, r.peso))
        reject_if("constraint", any_null(r.peso))
        self._set_weight(r, r.id_rutina_ejercicio, r.peso)

    def insert_sesion(self, r):
        reject_if(
            "duplicate",
            self._has("sesion_entrenamiento", id_alumno=r.id_alumno, fecha=r.fecha),
        )
        reject_if("constraint", self._unknown("alumno", r.id_alumno), any_null(r.fecha))
        reject_if(
            "constraint",
            any_out_of_range(1, 3, r.estado),
            any_longer_than(300, r.texto),
        )
        reject_if("trainee_not_active", self._inactive("alumno", r.id_alumno))
        return self._add(
            "sesion_entrenamiento", r.id_alumno, r.estado or 1, r.fecha, r.texto
        )

    def update_estado_sesion(self, r):
        session = self._target("sesion_entrenamiento", r.id_sesion)
        reject_if("bad_state", r.estado not in (1, 2, 3))
        reject_if("constraint", any_longer_than(300, r.texto))
        self._patch(session, id_estado_sesion=r.estado, comentarios_generales=r.texto)

    def insert_registro(self, r):
        unique_key = {
            "id_sesion": r.id_sesion,
            "id_rutina_ejercicio": r.id_rutina_ejercicio,
        }
        metrics = r.series, r.repeticiones, r.peso, r.rir
        reject_if("duplicate", self._has("registro_ejercicio", **unique_key))
        reject_if("negative_value", any_below(0, r.series, r.repeticiones, r.peso))
        reject_if("bad_rir", any_out_of_range(0, 10, r.rir))
        reject_if(
            "constraint",
            any_null(*metrics),
            any_longer_than(250, r.texto),
            self._unknown("sesion_entrenamiento", r.id_sesion),
        )
        reject_if(
            "constraint", self._unknown("rutina_ejercicio", r.id_rutina_ejercicio)
        )
        if "auto_sugerencia" in self.names:
            self._suggest(
                r,
                SimpleNamespace(
                    **self.stored["rutina_ejercicio"][r.id_rutina_ejercicio]
                ),
            )
        return self._add("registro_ejercicio", *unique_key.values(), *metrics, r.texto)

    def _suggest(self, r, prescription):
        routine = self.stored["rutina"].get(prescription.id_rutina, {})
        trainee = self.stored["alumno"].get(routine.get("id_alumno"), {})
        level = self.stored["nivel_alumno"].get(trainee.get("id_nivel_alumno"))
        targets_met = (
            r.series >= prescription.series_objetivo
            and r.repeticiones >= prescription.repeticiones_objetivo
        )
        if (
            level
            and targets_met
            and r.rir >= prescription.rir_objetivo
            and not self._pending(r.id_rutina_ejercicio)
        ):
            percentage = level["porcentaje_incremento_base"]
            if weight := increase_weight(prescription.peso_sugerido, percentage):
                values = (
                    r.recibida_en.date(),
                    prescription.peso_sugerido,
                    weight,
                    percentage,
                    AUTOMATIC_REASON,
                )
                self._add("sugerencia_progresion", r.id_rutina_ejercicio, 1, *values)

    def delete_registro(self, r):
        self._target("registro_ejercicio", r.id_registro)
        del self.stored["registro_ejercicio"][r.id_registro]

    def insert_sugerencia(self, r):
        values = r.peso, r.peso_nuevo, r.porcentaje, r.texto
        reject_if("already_pending", self._pending(r.id_rutina_ejercicio))
        reject_if(
            "weight_decrease", r.peso is not None and any_below(r.peso, r.peso_nuevo)
        )
        reject_if("bad_percentage", bad_percentage(r.porcentaje))
        reject_if(
            "constraint",
            any_null(*values),
            any_below(0, r.peso, r.peso_nuevo),
            any_longer_than(300, r.texto),
        )
        reject_if(
            "constraint", self._unknown("rutina_ejercicio", r.id_rutina_ejercicio)
        )
        return self._add(
            "sugerencia_progresion",
            r.id_rutina_ejercicio,
            1,
            r.recibida_en.date(),
            *values,
        )

    def resolver_sugerencia(self, r):
        suggestion = self.stored["sugerencia_progresion"].get(r.id_sugerencia, {})
        reject_if("not_pending", suggestion.get("id_estado_sugerencia") != 1)
        reject_if("bad_state", r.estado not in (2, 3, 4))
        suggestion["id_estado_sugerencia"] = r.estado
        prescription_id = suggestion["id_rutina_ejercicio"]
        if (
            r.estado == 4
            and "auto_peso" in self.names
            and not self._unknown("rutina_ejercicio", prescription_id)
        ):
            self._set_weight(r, prescription_id, suggestion["peso_sugerido"])

    def insert_historial(self, r):
        self._target("sugerencia_progresion", r.id_sugerencia)
        reject_if(
            "duplicate",
            self._has("historial_progresion", id_sugerencia=r.id_sugerencia),
        )
        reject_if(
            "constraint", r.accion not in (1, 2, 3), any_longer_than(300, r.texto)
        )
        reject_if(
            "constraint",
            any_null(r.peso, r.peso_nuevo),
            any_below(0, r.peso, r.peso_nuevo),
        )
        values = r.accion, r.recibida_en.date(), r.peso, r.peso_nuevo, r.texto
        return self._add("historial_progresion", r.id_sugerencia, *values)


class LinkedSerialRun(SerialRun):
    """Serial run over the linked log, whose requests can reference inserted rows by client key."""

    def __init__(self, stored, operations):
        self.original_ids = {
            name: {row[ALL_TABLES[name].id] for row in rows}
            for name, rows in stored.items()
        }
        self.targets = {operation.name: operation.table.id for operation in operations}
        self.ids_by_key = {}
        super().__init__(stored, operations, "solicitud_enlazada")

    def _run(self, request):
        arguments = vars(request)
        for name, table in ALL_TABLES.items():
            if (ref_column := table.id.replace("id_", "ref_", 1)) in arguments:
                if arguments[table.id] is None and arguments[ref_column] is not None:
                    arguments[table.id] = self.ids_by_key.get(
                        (name, arguments[ref_column]), "unknown"
                    )
                elif (
                    arguments[table.id] in self.stored[name]
                    and arguments[table.id] not in self.original_ids[name]
                ):
                    arguments[table.id] = "unknown"
        self.client_key, self.new_ids = request.clave, {}
        result = super()._run(request)
        row_id = result["new_id"] or arguments.get(self.targets[request.operacion])
        suggestion_id = (
            self.new_ids.get("sugerencia_progresion")
            if request.operacion == "insert_registro"
            else None
        )
        return result | {
            "row_id": row_id if result["outcome"] == "ok" else None,
            "raised_id": suggestion_id,
        }

    def _add(self, table_name, *values):
        new_id = self.new_ids[table_name] = super()._add(table_name, *values)
        self.stored[table_name][new_id] = self.added[table_name].pop()
        self.ids_by_key.setdefault((table_name, self.client_key), new_id)
        return new_id

"""Schemas of the write request log and the operations it supports."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql.types import TimestampNTZType

from liftledger.model import tables
from liftledger.model.tables import (
    CODE,
    COUNT,
    DATE,
    ID,
    KG,
    PERCENT,
    TEXT,
    Field,
    Table,
)

_ARGUMENT_TYPES = {
    "id_objetivo_entrenamiento": ID,
    "id_nivel_alumno": ID,
    "id_ejercicio": ID,
    "id_coach": ID,
    "id_alumno": ID,
    "id_rutina": ID,
    "id_rutina_ejercicio": ID,
    "id_sesion": ID,
    "id_registro": ID,
    "id_sugerencia": ID,
    "estado": CODE,
    "accion": CODE,
    "fecha": DATE,
    "series": COUNT,
    "repeticiones": COUNT,
    "rir": COUNT,
    "peso": KG,
    "peso_nuevo": KG,
    "porcentaje": PERCENT,
    "nombre": TEXT,
    "apellido": TEXT,
    "email": TEXT,
    "especialidad": TEXT,
    "grupo_muscular": TEXT,
    "tipo_ejercicio": TEXT,
    "texto": TEXT,
}

# id_solicitud defines the execution order. Delivery is at-least-once, so a request may appear as exact duplicate rows.
REQUEST_LOG = Table(
    "solicitud",
    (
        Field("id_solicitud", ID),
        Field("id_lote", ID),
        Field("operacion", TEXT),
        Field("recibida_en", TimestampNTZType()),
        Field("emitida_en", TimestampNTZType(), required=False),
        *(
            Field(name, data_type, required=False)
            for name, data_type in _ARGUMENT_TYPES.items()
        ),
    ),
)


def client_key_argument(id_column: str) -> str:
    """Return the linked-log argument that references a row by client key instead of by ``id_column``."""
    return id_column.replace("id_", "ref_", 1)


# Request log for clients that reference rows before knowing their ids. An insert may assign a client key, ``clave``.
LINKED_LOG = Table(
    "solicitud_enlazada",
    (
        *REQUEST_LOG.fields,
        Field("clave", ID, required=False),
        *(
            Field(client_key_argument(name), ID, required=False)
            for name in _ARGUMENT_TYPES
            if name.startswith("id_")
        ),
    ),
)

# Log state stored with each version: the requests already processed, and the row id assigned to each client key.
PROCESSED_IDS = Table("judged_ids", (Field("id_solicitud", ID),))
CLIENT_KEYS = Table(
    "client_keys",
    (
        Field("clave", ID),
        Field("table_name", TEXT),
        Field("row_id", ID),
        Field("id_solicitud", ID),
    ),
)


class OperationKind(Enum):
    INSERT = "insert"
    UPDATE = "update"
    DELETE = "delete"


@dataclass(frozen=True, eq=False, repr=False)
class Operation:
    """A type of write request.

    Each argument maps to the column of the same name in ``table`` unless ``renamed`` overrides it.
    """

    name: str
    kind: OperationKind
    table: Table
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    def __repr__(self) -> str:
        return self.name

    @property
    def columns(self) -> dict[str, str]:
        """The mapping from each argument to its target column."""
        return {
            argument: self.renamed.get(argument, argument)
            for argument in self.required + self.optional
        }


INSERT_GOAL = Operation(
    "insert_objetivo",
    OperationKind.INSERT,
    tables.GOALS,
    required=("nombre",),
    optional=("texto",),
    renamed={"nombre": "nombre_objetivo", "texto": "descripcion"},
)
INSERT_LEVEL = Operation(
    "insert_nivel",
    OperationKind.INSERT,
    tables.LEVELS,
    required=("nombre", "porcentaje"),
    optional=("texto",),
    renamed={
        "nombre": "nombre_nivel",
        "porcentaje": "porcentaje_incremento_base",
        "texto": "descripcion",
    },
)
UPDATE_LEVEL = Operation(
    "update_nivel",
    OperationKind.UPDATE,
    tables.LEVELS,
    required=("id_nivel_alumno",),
    optional=("porcentaje", "texto"),
    renamed={"porcentaje": "porcentaje_incremento_base", "texto": "descripcion"},
)
INSERT_EXERCISE = Operation(
    "insert_ejercicio",
    OperationKind.INSERT,
    tables.EXERCISES,
    required=("nombre", "grupo_muscular", "tipo_ejercicio"),
    optional=("texto",),
    renamed={"texto": "descripcion"},
)
UPDATE_EXERCISE = Operation(
    "update_ejercicio",
    OperationKind.UPDATE,
    tables.EXERCISES,
    required=("id_ejercicio",),
    optional=("nombre", "grupo_muscular", "tipo_ejercicio", "texto"),
    renamed={"texto": "descripcion"},
)
INSERT_COACH = Operation(
    "insert_coach",
    OperationKind.INSERT,
    tables.COACHES,
    required=("nombre", "apellido", "email"),
    optional=("especialidad",),
)
UPDATE_COACH = Operation(
    "update_coach",
    OperationKind.UPDATE,
    tables.COACHES,
    required=("id_coach",),
    optional=("nombre", "apellido", "email", "especialidad", "estado"),
    renamed={"estado": "id_estado_coach"},
)
INSERT_TRAINEE = Operation(
    "insert_alumno",
    OperationKind.INSERT,
    tables.TRAINEES,
    required=("id_coach", "id_nivel_alumno", "nombre", "apellido", "email"),
    optional=("id_objetivo_entrenamiento", "fecha"),
    renamed={"fecha": "fecha_alta"},
)
UPDATE_TRAINEE_STATE = Operation(
    "update_estado_alumno",
    OperationKind.UPDATE,
    tables.TRAINEES,
    required=("id_alumno", "estado"),
    renamed={"estado": "id_estado_alumno"},
)
INSERT_ROUTINE = Operation(
    "insert_rutina",
    OperationKind.INSERT,
    tables.ROUTINES,
    required=("id_alumno", "nombre", "fecha"),
    optional=("id_objetivo_entrenamiento",),
    renamed={"fecha": "fecha_inicio"},
)
UPDATE_ROUTINE = Operation(
    "update_rutina",
    OperationKind.UPDATE,
    tables.ROUTINES,
    required=("id_rutina",),
    optional=("nombre", "id_objetivo_entrenamiento", "estado", "fecha"),
    renamed={"estado": "id_estado_rutina", "fecha": "fecha_fin"},
)
INSERT_PRESCRIPTION = Operation(
    "insert_prescripcion",
    OperationKind.INSERT,
    tables.PRESCRIPTIONS,
    required=("id_rutina", "id_ejercicio", "series", "repeticiones", "peso", "rir"),
    optional=("texto",),
    renamed={
        "series": "series_objetivo",
        "repeticiones": "repeticiones_objetivo",
        "peso": "peso_sugerido",
        "rir": "rir_objetivo",
        "texto": "observaciones",
    },
)
UPDATE_WEIGHT = Operation(
    "update_peso",
    OperationKind.UPDATE,
    tables.PRESCRIPTIONS,
    required=("id_rutina_ejercicio", "peso"),
    renamed={"peso": "peso_sugerido"},
)
INSERT_SESSION = Operation(
    "insert_sesion",
    OperationKind.INSERT,
    tables.SESSIONS,
    required=("id_alumno", "fecha"),
    optional=("estado", "texto"),
    renamed={"estado": "id_estado_sesion", "texto": "comentarios_generales"},
)
UPDATE_SESSION_STATE = Operation(
    "update_estado_sesion",
    OperationKind.UPDATE,
    tables.SESSIONS,
    required=("id_sesion", "estado"),
    optional=("texto",),
    renamed={"estado": "id_estado_sesion", "texto": "comentarios_generales"},
)
INSERT_RECORD = Operation(
    "insert_registro",
    OperationKind.INSERT,
    tables.RECORDS,
    required=(
        "id_sesion",
        "id_rutina_ejercicio",
        "series",
        "repeticiones",
        "peso",
        "rir",
    ),
    optional=("texto",),
    renamed={
        "series": "series_realizadas",
        "repeticiones": "repeticiones_realizadas",
        "peso": "peso_utilizado",
        "rir": "rir_promedio",
        "texto": "observaciones",
    },
)
DELETE_RECORD = Operation(
    "delete_registro", OperationKind.DELETE, tables.RECORDS, required=("id_registro",)
)
INSERT_SUGGESTION = Operation(
    "insert_sugerencia",
    OperationKind.INSERT,
    tables.SUGGESTIONS,
    required=("id_rutina_ejercicio", "peso", "peso_nuevo", "porcentaje", "texto"),
    renamed={
        "peso": "peso_actual",
        "peso_nuevo": "peso_sugerido",
        "porcentaje": "porcentaje_incremento",
        "texto": "motivo",
    },
)
RESOLVE_SUGGESTION = Operation(
    "resolver_sugerencia",
    OperationKind.UPDATE,
    tables.SUGGESTIONS,
    required=("id_sugerencia", "estado"),
    renamed={"estado": "id_estado_sugerencia"},
)
INSERT_HISTORY = Operation(
    "insert_historial",
    OperationKind.INSERT,
    tables.HISTORY,
    required=("id_sugerencia", "accion", "peso", "peso_nuevo"),
    optional=("texto",),
    renamed={
        "accion": "id_accion_progresion",
        "peso": "peso_anterior",
        "texto": "observaciones",
    },
)

OPERATIONS = (
    INSERT_GOAL,
    INSERT_LEVEL,
    UPDATE_LEVEL,
    INSERT_EXERCISE,
    UPDATE_EXERCISE,
    INSERT_COACH,
    UPDATE_COACH,
    INSERT_TRAINEE,
    UPDATE_TRAINEE_STATE,
    INSERT_ROUTINE,
    UPDATE_ROUTINE,
    INSERT_PRESCRIPTION,
    UPDATE_WEIGHT,
    INSERT_SESSION,
    UPDATE_SESSION_STATE,
    INSERT_RECORD,
    DELETE_RECORD,
    INSERT_SUGGESTION,
    RESOLVE_SUGGESTION,
    INSERT_HISTORY,
)

# Side effects are writes triggered by an accepted request, under its request id. They cannot be requested directly.
AUTO_INSERT_SUGGESTION = Operation(
    "auto_sugerencia",
    OperationKind.INSERT,
    tables.SUGGESTIONS,
    INSERT_SUGGESTION.required,
    renamed=INSERT_SUGGESTION.renamed,
)
AUTO_UPDATE_WEIGHT = Operation(
    "auto_peso",
    OperationKind.UPDATE,
    tables.PRESCRIPTIONS,
    UPDATE_WEIGHT.required,
    renamed=UPDATE_WEIGHT.renamed,
)
SIDE_EFFECT_TRIGGERS = {
    AUTO_INSERT_SUGGESTION: INSERT_RECORD,
    AUTO_UPDATE_WEIGHT: RESOLVE_SUGGESTION,
}
SIDE_EFFECTS = tuple(SIDE_EFFECT_TRIGGERS)
ALL_OPERATIONS = OPERATIONS + SIDE_EFFECTS

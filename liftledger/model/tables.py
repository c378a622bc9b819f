"""Schemas and constraints of the eleven stored tables.

Parquet enforces none of these constraints. The loader, the write jobs and the audits all read them from this module.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from liftledger.model import codes

ID = LongType()
CODE = ShortType()
COUNT = IntegerType()
DATE = DateType()
TEXT = StringType()
KG, PERCENT = DecimalType(6, 2), DecimalType(5, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the maximum string length, in code points."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A stored table definition. The first field is the primary key.

    Attributes:
        parents: tables referenced by foreign key. Each foreign key column has the same name as the parent's id.
        codes: the allowed values of the state or action column.
        checks: check constraints, as SQL predicates by name. As in SQL, a null result is not a violation.
        unique: the columns of the unique key. String comparison ignores case and trailing spaces.
        single_per: a foreign key column that allows only one row in state 1 (active or pending) per value.
    """

    name: str
    fields: tuple[Field, ...]
    parents: tuple[Table, ...] = ()
    codes: codes.CodeList | None = None
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    single_per: str | None = None

    def __repr__(self) -> str:
        return self.name

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )


GOALS = Table(
    "objetivo_entrenamiento",
    (
        Field("id_objetivo_entrenamiento", ID),
        Field("nombre_objetivo", TEXT, 80),
        Field("descripcion", TEXT, 250, required=False),
    ),
    unique=("nombre_objetivo",),
)

LEVELS = Table(
    "nivel_alumno",
    (
        Field("id_nivel_alumno", ID),
        Field("nombre_nivel", TEXT, 50),
        Field("porcentaje_incremento_base", PERCENT),
        Field("descripcion", TEXT, 250, required=False),
    ),
    checks={
        "porcentaje_incremento_base": "porcentaje_incremento_base > 0 AND porcentaje_incremento_base <= 100"
    },
    unique=("nombre_nivel",),
)

EXERCISES = Table(
    "ejercicio",
    (
        Field("id_ejercicio", ID),
        Field("nombre", TEXT, 100),
        Field("grupo_muscular", TEXT, 80),
        Field("tipo_ejercicio", TEXT, 50),
        Field("descripcion", TEXT, 250, required=False),
    ),
    unique=("nombre",),
)

COACHES = Table(
    "coach",
    (
        Field("id_coach", ID),
        Field("nombre", TEXT, 80),
        Field("apellido", TEXT, 80),
        Field("email", TEXT, 120),
        Field("especialidad", TEXT, 80, required=False),
        Field("id_estado_coach", CODE),
    ),
    codes=codes.COACH_STATES,
    unique=("email",),
)

TRAINEES = Table(
    "alumno",
    (
        Field("id_alumno", ID),
        Field("id_coach", ID),
        Field("id_nivel_alumno", ID),
        Field("id_objetivo_entrenamiento", ID, required=False),
        Field("id_estado_alumno", CODE),
        Field("nombre", TEXT, 80),
        Field("apellido", TEXT, 80),
        Field("email", TEXT, 120),
        Field("fecha_alta", DATE),
    ),
    parents=(LEVELS, GOALS, COACHES),
    codes=codes.TRAINEE_STATES,
    unique=("email",),
)

ROUTINES = Table(
    "rutina",
    (
        Field("id_rutina", ID),
        Field("id_alumno", ID),
        Field("id_objetivo_entrenamiento", ID, required=False),
        Field("id_estado_rutina", CODE),
        Field("nombre", TEXT, 100),
        Field("fecha_inicio", DATE),
        Field("fecha_fin", DATE, required=False),
    ),
    parents=(GOALS, TRAINEES),
    codes=codes.ROUTINE_STATES,
    checks={"fecha_fin": "fecha_fin >= fecha_inicio"},
    unique=("id_alumno", "nombre", "fecha_inicio"),
    single_per="id_alumno",
)

PRESCRIPTIONS = Table(
    "rutina_ejercicio",
    (
        Field("id_rutina_ejercicio", ID),
        Field("id_rutina", ID),
        Field("id_ejercicio", ID),
        Field("series_objetivo", COUNT),
        Field("repeticiones_objetivo", COUNT),
        Field("peso_sugerido", KG),
        Field("rir_objetivo", COUNT),
        Field("observaciones", TEXT, 250, required=False),
    ),
    parents=(EXERCISES, ROUTINES),
    checks={
        "series_objetivo": "series_objetivo > 0",
        "repeticiones_objetivo": "repeticiones_objetivo > 0",
        "peso_sugerido": "peso_sugerido >= 0",
        "rir_objetivo": "rir_objetivo BETWEEN 0 AND 10",
    },
    unique=("id_rutina", "id_ejercicio"),
)

SESSIONS = Table(
    "sesion_entrenamiento",
    (
        Field("id_sesion", ID),
        Field("id_alumno", ID),
        Field("id_estado_sesion", CODE),
        Field("fecha", DATE),
        Field("comentarios_generales", TEXT, 300, required=False),
    ),
    parents=(TRAINEES,),
    codes=codes.SESSION_STATES,
    unique=("id_alumno", "fecha"),
)

RECORDS = Table(
    "registro_ejercicio",
    (
        Field("id_registro", ID),
        Field("id_sesion", ID),
        Field("id_rutina_ejercicio", ID),
        Field("series_realizadas", COUNT),
        Field("repeticiones_realizadas", COUNT),
        Field("peso_utilizado", KG),
        Field("rir_promedio", COUNT),
        Field("observaciones", TEXT, 250, required=False),
    ),
    parents=(SESSIONS, PRESCRIPTIONS),
    checks={
        "series_realizadas": "series_realizadas >= 0",
        "repeticiones_realizadas": "repeticiones_realizadas >= 0",
        "peso_utilizado": "peso_utilizado >= 0",
        "rir_promedio": "rir_promedio BETWEEN 0 AND 10",
    },
    unique=("id_sesion", "id_rutina_ejercicio"),
)

SUGGESTIONS = Table(
    "sugerencia_progresion",
    (
        Field("id_sugerencia", ID),
        Field("id_rutina_ejercicio", ID),
        Field("id_estado_sugerencia", CODE),
        Field("fecha_sugerencia", DATE),
        Field("peso_actual", KG),
        Field("peso_sugerido", KG),
        Field("porcentaje_incremento", PERCENT),
        Field("motivo", TEXT, 300),
    ),
    parents=(PRESCRIPTIONS,),
    codes=codes.SUGGESTION_STATES,
    checks={
        "peso_actual": "peso_actual >= 0",
        "peso_sugerido": "peso_sugerido >= 0",
        "porcentaje_incremento": "porcentaje_incremento > 0 AND porcentaje_incremento <= 100",
        "incremento_real": "peso_sugerido >= peso_actual",
    },
    single_per="id_rutina_ejercicio",
)

HISTORY = Table(
    "historial_progresion",
    (
        Field("id_historial", ID),
        Field("id_sugerencia", ID),
        Field("id_accion_progresion", CODE),
        Field("fecha_resolucion", DATE),
        Field("peso_anterior", KG),
        Field("peso_nuevo", KG),
        Field("observaciones", TEXT, 300, required=False),
    ),
    parents=(SUGGESTIONS,),
    codes=codes.HISTORY_ACTIONS,
    checks={"peso_anterior": "peso_anterior >= 0", "peso_nuevo": "peso_nuevo >= 0"},
    unique=("id_sugerencia",),
)

# Tables in topological order: each table's parents are all in earlier levels.
DEPENDENCY_LEVELS = (
    (GOALS, LEVELS, EXERCISES, COACHES),
    (TRAINEES,),
    (ROUTINES, SESSIONS),
    (PRESCRIPTIONS,),
    (RECORDS, SUGGESTIONS),
    (HISTORY,),
)
TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)

# Records delivered as text: the raw lines in their original order, each with its source file id.
DELIVERED_LINES = Table(
    "entrega_registro",
    (
        Field("id_linea", ID),
        Field("id_archivo", ID),
        Field("linea", TEXT, required=False),
    ),
)

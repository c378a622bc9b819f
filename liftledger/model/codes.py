"""State and action codes, and their display labels for reports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coaches, trainees and routines use the same code for their active state.
ACTIVE = 1
# State of a trainee who has left.
DEPARTED = 3
# Session states.
COMPLETE, PARTIAL, CANCELLED = 1, 2, 3
# Suggestion states.
PENDING, APPROVED, REJECTED, APPLIED = 1, 2, 3, 4
# History entry actions.
FILED_AS_APPROVED = 1
FILED_AS_REJECTED = 2
FILED_AS_MODIFIED = 3

TRAINED_STATES = (COMPLETE, PARTIAL)
RESOLVED_STATES = (APPROVED, REJECTED, APPLIED)
ACCEPTED_STATES = (APPROVED, APPLIED)


@dataclass(frozen=True, eq=False)
class CodeList:
    """A static code-to-label lookup. It is inlined into expressions, so decoding a column needs no join."""

    name: str
    labels: Mapping[int, str]
    label_column: str = "nombre_estado"

    @property
    def column(self) -> str:
        """The name of the column that holds these codes."""
        return f"id_{self.name}"

    def is_listed(self) -> Column:
        """Return whether the column holds a valid code, or null if the column is null."""
        return F.col(self.column).isin(*self.labels)

    def label(self) -> Column:
        """Return the label for the column's code, or null if the code is unknown."""
        return F.coalesce(
            *(
                F.when(F.col(self.column) == code, label)
                for code, label in self.labels.items()
            )
        )


COACH_STATES = CodeList("estado_coach", {1: "Activo", 2: "Inactivo", 3: "Suspendido"})
TRAINEE_STATES = CodeList("estado_alumno", {1: "Activo", 2: "Pausado", 3: "Baja"})
ROUTINE_STATES = CodeList("estado_rutina", {1: "Activa", 2: "Finalizada", 3: "Pausada"})
SESSION_STATES = CodeList(
    "estado_sesion", {1: "Completa", 2: "Parcial", 3: "Cancelada"}
)
SUGGESTION_STATES = CodeList(
    "estado_sugerencia", {1: "Pendiente", 2: "Aprobada", 3: "Rechazada", 4: "Aplicada"}
)
HISTORY_ACTIONS = CodeList(
    "accion_progresion",
    {1: "Aprobada", 2: "Rechazada", 3: "Modificada"},
    "nombre_accion",
)

CODE_LISTS = (
    COACH_STATES,
    TRAINEE_STATES,
    ROUTINE_STATES,
    SESSION_STATES,
    SUGGESTION_STATES,
    HISTORY_ACTIONS,
)

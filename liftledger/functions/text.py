"""Column expressions for display labels and text key normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that reports show for a null goal or note.
NO_GOAL = "Sin objetivo"
NO_NOTE = "-"


def full_name() -> Column:
    """Concatenate a coach's or trainee's first and last name, exactly as stored."""
    return F.concat("nombre", F.lit(" "), "apellido")


def goal_label() -> Column:
    """Return the name of a left-joined goal, or a placeholder if it is null."""
    return F.coalesce("nombre_objetivo", F.lit(NO_GOAL))


def note_label() -> Column:
    """Return the note of a record or history entry, or a placeholder if it is null. Empty strings are preserved."""
    return F.coalesce("observaciones", F.lit(NO_NOTE))


def key_text(text: Column | str) -> Column:
    """Normalize a text key for comparison by lowercasing and trimming trailing spaces. Accents are preserved."""
    return F.lower(F.rtrim(text))

"""Generate small random tables with conflicts, orphaned foreign keys, ties and boundary values.

All names, emails and free-text values are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from liftledger.model.operations import (
    LINKED_LOG,
    OPERATIONS,
    REQUEST_LOG,
    OperationKind,
    client_key_argument,
)
from liftledger.model.tables import DELIVERED_LINES, RECORDS, TABLES

_TABLE_ROW_COUNTS = {
    "objetivo_entrenamiento": 4,
    "nivel_alumno": 5,
    "ejercicio": 14,
    "coach": 12,
    "alumno": 30,
    "rutina": 60,
    "rutina_ejercicio": 120,
    "sesion_entrenamiento": 200,
    "registro_ejercicio": 900,
    "sugerencia_progresion": 300,
    "historial_progresion": 250,
}
_OPERATION_WEIGHTS = {
    "insert_registro": 8,
    "update_rutina": 4,
    "delete_registro": 3,
    "resolver_sugerencia": 3,
}
_SAMPLE_NAMES = [
    "Ana",
    "Ánadro",
    " Ana",
    "Ana%",
    "Ñu",
    "",
    "a_b",
    *(f"Nombre {number}" for number in range(12)),
]
_SAMPLE_NOTES = [
    "",
    " ",
    "-",
    "NULL",
    r"\N",
    "\\",
    r"a\\n\134",
    'di "hola", sí',
    "uno\tdos\r\ntres\n",
    "\0",
    "💪" * 250,
]
_SAMPLE_DATES = [
    date(2026, 6, 1) + timedelta(days)
    for days in (-500, -152, -151, -62, -61, -31, -30, -7, -1, 0, 1, 6, 29, 35)
]
# Daylight saving time in the test time zone skips 02:00 to 03:00 on the second day.
_LOG_START = datetime(2026, 3, 28)


def generate_messy_tables(seed, requests=2500):
    """Return rows by table name, guaranteeing only unique IDs, non-null required columns and identical duplicates."""
    generator = _MessyDataGenerator(seed)
    tables = {
        table.name: [
            generator.row(table.fields[1:]) | {table.id: row_id}
            for row_id in generator.ids[table.id]
        ]
        for table in TABLES
    }
    # Level percentages determine most suggestions, so hard-code them: two typical, one tiny and two invalid.
    for level, percentage in zip(
        tables["nivel_alumno"],
        ["2.50", "7.50", "0.01", "150.00", "-250.00"],
        strict=True,
    ):
        level["porcentaje_incremento_base"] = percentage
    records = tables[RECORDS.name]
    return tables | {
        REQUEST_LOG.name: generator.log(requests, records),
        LINKED_LOG.name: generator.linked(generator.log(requests, records)),
        DELIVERED_LINES.name: generator.delivery(requests // 4, records),
    }


class _MessyDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        id_pool = [*range(-3, 1200), *range(2**40, 2**40 + 300)]
        self.ids = {
            table.id: self.random.sample(id_pool, _TABLE_ROW_COUNTS[table.name])
            for table in TABLES
        }

    def row(self, fields, null_rate=0.3):
        return {
            column.name: (
                self.value(column)
                if column.required or self.random.random() > null_rate
                else None
            )
            for column in fields
        }

    def log(self, size, records):
        weights = [
            _OPERATION_WEIGHTS.get(operation.name, 1.5) for operation in OPERATIONS
        ]
        arguments = REQUEST_LOG.fields[5:]
        log, request_id, received_at = [], 0, _LOG_START
        for operation in self.random.choices(OPERATIONS, weights, k=size):
            request_id += self.random.choice([1, 2, 2**33])
            received_at += timedelta(minutes=self.random.choice([0, 0, 0, 0, 0, 30]))
            request = self.row(arguments, 0.5) | self.row(
                [a for a in arguments if a.name in operation.required], 0.02
            )
            if self.random.random() < 0.3:
                # Concentrate deletes and reinserts on a small set of records.
                record = self.random.choice(records[:25])
                request |= {
                    name: record[name]
                    for name in ("id_registro", "id_sesion", "id_rutina_ejercicio")
                }
            request |= {
                "id_solicitud": request_id,
                "id_lote": self.random.randrange(60),
                "operacion": self.mostly(
                    [operation.name], ["", "INSERT_SESION", "update_peso ", "auto_peso"]
                ),
                "recibida_en": received_at
                + timedelta(seconds=self.mostly([0], [-200_000, 0.5])),
                "emitida_en": self.mostly(
                    [
                        received_at - timedelta(hours=h)
                        for h in (0, 1, 24, 24.001, 90, -5)
                    ],
                    [None],
                ),
            }
            log += [request] * self.mostly([1], [2, 3])
        self.random.shuffle(log)
        return log

    def linked(self, log):
        """Assign client keys (some duplicated) to inserts, and reference most rows by a recent or future key."""
        requests_by_id = {}
        last_key = dict.fromkeys(TABLES, 0)
        insert_targets = {
            operation.name: operation.table
            for operation in OPERATIONS
            if operation.kind is OperationKind.INSERT
        }
        for request_id, request in sorted(
            {request["id_solicitud"]: dict(request) for request in log}.items()
        ):
            for table in TABLES[:-1]:
                if self.random.random() < (0.3 if table in TABLES[:3] else 0.6):
                    request[client_key_argument(table.id)] = last_key[
                        table
                    ] - self.mostly([0, 0, 1, 2, 3, 4], [-1, -900])
                    request[table.id] = self.mostly(
                        [None], [request[table.id], max(self.ids[table.id]) + 1]
                    )
            if table := insert_targets.get(request["operacion"]):
                last_key[table] += self.random.choice([1, 1, 0])
                request["clave"] = self.mostly(
                    [last_key[table]], [None, last_key[table] - 2]
                )
            if self.random.random() < 0.4:
                request |= {
                    "id_sugerencia": None,
                    "ref_sugerencia": last_key[RECORDS] - self.random.randrange(8),
                }
            for name in ("nombre", "email"):
                request[name] = (
                    request[name]
                    and self.random.choice(["", "1", "2", "3"]) + request[name]
                )
            requests_by_id[request_id] = request
        return [requests_by_id[request["id_solicitud"]] for request in log]

    def delivery(self, size, records):
        """Generate CSV lines for new, duplicate and modified records, including some malformed lines."""
        lines, seen_records = [], records[:40]
        for line_id in self.random.sample(range(10 * size), size):
            record = self.row(RECORDS.fields[1:]) | {
                "id_registro": self.random.randrange(2000, 2000 + 3 * size)
            }
            existing = self.random.choice(seen_records)
            seen_records.append(
                self.random.choice(
                    [record] * 4 + [existing, existing | {"observaciones": None}]
                )
            )
            *numeric_values, note = (seen_records[-1][name] for name in RECORDS.columns)
            quoted = "" if note is None else '"' + note.replace('"', '""') + '"'
            line = ",".join(
                [
                    *map(str, numeric_values),
                    self.random.choice([quoted, quoted, note or ""]),
                ]
            )
            malformed = [
                None,
                "",
                line[:-1],
                line + line,
                " " + line,
                line.replace(".", ".00"),
                line.replace(",", "\n,"),
            ]
            lines.append(
                {
                    "id_linea": line_id,
                    "id_archivo": line_id // 900,
                    "linea": self.mostly([line], malformed),
                }
            )
        return lines

    def value(self, column):
        data_type = column.type.simpleString()
        if data_type == "bigint":
            valid_ids = self.ids[column.name]
            return (
                valid_ids[0]
                if self.random.random() < 0.25
                else self.mostly(valid_ids, [5000, 5001])
            )
        if data_type == "smallint":
            applied_codes = (
                [4, 4] if column.name in ("estado", "id_estado_sugerencia") else []
            )
            return self.mostly([1, 1, 1, 2, 3, *applied_codes], [0, 4, 9])
        if (
            data_type == "int"
            and column.name.endswith("_objetivo")
            and self.random.random() < 0.6
        ):
            # Use low targets so that many records trigger a suggestion.
            return 1
        if data_type == "int" and column.name.startswith("rir"):
            return self.mostly([0, 1, 2, 10], [-1, 11])
        if data_type == "int":
            return self.mostly([1, 3, 4, 5], [0, 0, -2, -2, 2**31 - 1])
        if data_type == "decimal(6,2)":
            return self.mostly(
                ["0.10", "0.20", "20", "82.50", "82.51", "115"],
                ["0", "-0.01", "-7.25", "9999.99"],
            )
        if data_type == "decimal(5,2)":
            return self.mostly(
                ["0.01", "2.50", "5.00", "100.00"], ["0", "-1.00", "100.01"]
            )
        if data_type == "date":
            return self.random.choice(_SAMPLE_DATES)
        return self.text(column.name)

    def text(self, column_name):
        if column_name in (
            "texto",
            "observaciones",
            "descripcion",
            "motivo",
            "comentarios_generales",
        ):
            return self.mostly(_SAMPLE_NOTES, ["n" * 251, "n" * 300, "n" * 299 + "  "])
        word = self.mostly(
            _SAMPLE_NAMES,
            ["w" * length for length in (50, 51, 80, 81, 100, 101, 120, 121)],
        )
        return self.random.choice([word, word, word.upper(), word + " "])

    def mostly(self, common_values, rare_values):
        return self.random.choice(
            common_values if self.random.random() < 0.94 else rare_values
        )

r"""Read and write text files in the common database bulk-load format, and parse individual CSV lines.

The files are tab-separated, with one row per line and no header. ``\N`` is null. In strings, ``\\``, ``\t``, ``\n``
and ``\r`` escape a backslash, tab, newline and carriage return. Unlike quoted CSV, where a value may span lines, this
format is splittable at any line, so many tasks can read one large delivery in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from liftledger.functions.logic import any_of
from liftledger.model.tables import Table

_DELIMITER = "\t"
_NULL_MARKER = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
# The octal escape for a backslash. Unlike a doubled backslash, it can't be mistaken for the start of the next escape.
_OCTAL_BACKSLASH = r"\134"


def write_delimited(rows: DataFrame, text_dir: str) -> None:
    """Write rows to a new directory of tab-separated files."""
    fields = (
        (
            _escape(F.col(field.name))
            if field.dataType == StringType()
            else F.col(field.name).cast("string")
        )
        for field in rows.schema
    )
    rows.select(
        F.concat_ws(
            _DELIMITER, *(F.coalesce(field, F.lit(_NULL_MARKER)) for field in fields)
        )
    ).write.text(text_dir)


def read_delimited(spark: SparkSession, text_dir: str, table: Table) -> DataFrame:
    """Read tab-separated files with a table's declared schema.

    The result has the table's columns plus ``file``, ``line`` and ``parsed``, which is false if the line has the
    wrong number of fields or a value that can't be cast losslessly to its column's type.
    """
    lines_df = spark.read.text(text_dir).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    lines_df = lines_df.withColumn("raw", F.split("line", _DELIMITER))
    raw_values = [
        F.nullif(F.get("raw", index), F.lit(_NULL_MARKER))
        for index in range(len(table.fields))
    ]
    typed_df = lines_df.withColumns(
        {
            column.name: _cast_field(text, column.type)
            for column, text in zip(table.fields, raw_values)
        }
    )
    cast_failed = any_of(
        text.isNotNull() & F.isnull(name)
        for name, text in zip(table.columns, raw_values)
    )
    is_parsed = (F.size("raw") == len(table.fields)) & ~cast_failed
    # The inline generator stops Spark from reparsing the line for every column that a downstream filter references.
    return typed_df.select(
        "file",
        "line",
        F.inline(F.array(F.struct(*table.columns, is_parsed.alias("parsed")))),
    )


def parse_quoted(lines_df: DataFrame, line_column: str, table: Table) -> DataFrame:
    """Parse CSV lines, adding a table's columns and a ``parsed`` flag. The columns are null where parsing fails.

    All fields but the last must be plain numbers that fit their types. The last is a string: empty for null, unquoted
    text without commas or quotes, or any double-quoted text with embedded quotes doubled.
    """
    *numeric_columns, text_column = table.fields
    fields = [F.get("raw", index) for index in range(len(table.fields))]
    values = {
        column.name: _parse_plain_number(field, column.type)
        for column, field in zip(numeric_columns, fields)
    }
    text = fields[-1]
    inner_text = text.substr(F.lit(2), F.length(text) - 2)
    is_enclosed = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
    is_quoted = is_enclosed & ~_replace_all(inner_text, {'""': ""}).contains('"')
    is_valid_text = any_of([is_quoted, ~text.rlike('[,"]')])
    is_parsed = is_valid_text & ~any_of(value.isNull() for value in values.values())
    values[text_column.name] = F.when(
        is_quoted, _replace_all(inner_text, {'""': '"'})
    ).otherwise(F.nullif(text, F.lit("")))

    row_struct = F.when(
        is_parsed, F.struct(*(value.alias(name) for name, value in values.items()))
    )
    split_df = lines_df.withColumn("raw", F.split(line_column, ",", len(fields)))
    return split_df.select(*lines_df.columns, F.inline(F.array(row_struct))).withColumn(
        "parsed", F.isnotnull(table.id)
    )


def _parse_plain_number(text: Column, data_type: DataType) -> Column:
    fraction_pattern = (
        rf"(\.[0-9]{{1,{data_type.scale}}})?"
        if isinstance(data_type, DecimalType)
        else ""
    )
    return F.when(
        text.rlike(rf"\A-?[0-9]+{fraction_pattern}\z"), text.try_cast(data_type)
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return _unescape(text)
    if isinstance(data_type, DecimalType):
        # A cast alone would silently lose digits beyond the type's scale.
        return F.when(
            ~text.rlike(rf"\.\d{{{data_type.scale}}}0*[1-9]|[eE]"),
            text.try_cast(data_type),
        )
    return text.try_cast(data_type)


def _escape(text: Column) -> Column:
    return _replace_all(text, {"\\": r"\\", **_ESCAPES})


def _unescape(text: Column) -> Column:
    unescape_map = {escape: character for character, escape in _ESCAPES.items()}
    return _replace_all(
        text, {r"\\": _OCTAL_BACKSLASH, **unescape_map, _OCTAL_BACKSLASH: "\\"}
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text

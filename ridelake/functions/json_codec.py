"""JSON trip messages: decoding both payload layouts, encoding, classifying.

Two layouts exist. The *object* layout holds the 24 trip fields by name; the
*positional* layout is a JSON array of the 24 values in declared order, where
a time may be wrapped as ``{"$date": x}`` (ISO text, or epoch milliseconds).

Every step is a built-in Spark expression, so decoding stays inside the JVM
and whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, MapType, StringType, StructField, StructType, TimestampNTZType

from ridelake.schema import TRIP_FIELDS, TRIP_SCHEMA

_TIME_TYPES = (TimestampNTZType, DateType)


def parse_schema(schema: StructType) -> StructType:
    """The schema used to parse object payloads: time fields read as text.

    A direct parse into a ``timestamp_ntz`` field rejects zone suffixes, while
    ``try_cast`` of the text keeps the wall-clock value and drops the suffix.
    """
    return StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, _TIME_TYPES) else f.dataType, True) for f in schema.fields]
    )


OBJECT_PARSE_SCHEMA = parse_schema(TRIP_SCHEMA)

# ``{"$date": "<iso>"}`` or ``{"$date": <epoch millis>}`` as element text.
_WRAPPED_DATE = r'^\s*\{\s*"\$date"\s*:\s*(?:"([^"]*)"|(-?[0-9]+))\s*\}\s*$'
# Epoch milliseconds accepted for wrapped dates: years 0001 to 9999.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999

LAYOUTS = ("object", "positional")

# Validity classes of a payload, in the order they are tested.
CLASS_NULL = "null_value"
CLASS_EMPTY = "empty"
CLASS_NOT_JSON = "not_json"
CLASS_WRONG_SHAPE = "wrong_shape"
CLASS_NO_FIELDS = "no_fields"
CLASS_OBJECT = "object_layout"
CLASS_ARRAY = "array_layout"
BAD_CLASSES = (CLASS_NULL, CLASS_EMPTY, CLASS_NOT_JSON, CLASS_WRONG_SHAPE, CLASS_NO_FIELDS)
GOOD_CLASSES = (CLASS_OBJECT, CLASS_ARRAY)


def payload_text(value: str | Column = "value") -> Column:
    """Message bytes as text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def time_from_text(text: Column) -> Column:
    """ISO date-time text (``T`` or space, optional fraction and zone) to wall clock."""
    # A bare number would be read as a year.
    return F.when(text.rlike(r"^\s*\d{4}-\d"), text.try_cast(TimestampNTZType()))


def time_from_element(element: Column) -> Column:
    """A positional time element: plain ISO text or a ``{"$date": x}`` wrapper."""
    iso = F.regexp_extract(element, _WRAPPED_DATE, 1)
    millis = F.regexp_extract(element, _WRAPPED_DATE, 2).try_cast("bigint")
    from_millis = F.when(
        millis.between(_MIN_MILLIS, _MAX_MILLIS),
        F.timestamp_add("MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast(TimestampNTZType())),
    )
    return (
        F.when(millis.isNotNull(), from_millis)
        .when(element.rlike(_WRAPPED_DATE), time_from_text(iso))
        .otherwise(time_from_text(element))
    )


# White space that may surround a JSON document.
_JSON_SPACE = " \t\n\r"
# The same characters, and the brackets, as hex of their single UTF-8 byte.
_SPACE_HEX = ("20", "09", "0A", "0D")
OPEN_OBJECT, CLOSE_OBJECT, OPEN_ARRAY, CLOSE_ARRAY = "7B", "7D", "5B", "5D"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_document(text: Column) -> Column:
    """Whether ``text`` is exactly one complete JSON document.

    JSON functions stop reading where a first document ends. Put inside
    brackets, text that holds more or less than one document gives another
    number of elements or none; put inside an object, text that closes the
    brackets itself is found out.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    wrapped = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, bad string", _STRICT | {"columnNameOfCorruptRecord": "bad"}
    )
    return F.coalesce((F.size(elements) == 1) & wrapped["bad"].isNull(), F.lit(False))


def json_object_text(value: str) -> Column:
    """The payload as text if it is exactly one JSON object, else null."""
    text = payload_text(value)
    return F.when(_is_object_text(F.col(value)) & is_one_document(text), text)


def _char_hex(text: Column) -> Column:
    return F.hex(F.encode(text, "UTF-8"))


def first_char(payload: Column) -> Column:
    """Hex of the payload's first byte after leading JSON white space ('' if none).

    Brackets and JSON white space are single bytes in UTF-8, so the common
    case reads one byte; only a payload that starts with white space is
    trimmed as text.
    """
    head = F.hex(F.substring(payload, 1, 1))
    trimmed = _char_hex(F.substring(F.ltrim(payload.cast("string"), F.lit(_JSON_SPACE)), 1, 1))
    return F.when(head.isin(*_SPACE_HEX), trimmed).otherwise(head)


def last_char(payload: Column) -> Column:
    """Hex of the payload's last byte before trailing JSON white space ('' if none)."""
    end = F.hex(F.substring(payload, -1, 1))
    trimmed = _char_hex(F.substring(F.rtrim(payload.cast("string"), F.lit(_JSON_SPACE)), -1, 1))
    return F.when(end.isin(*_SPACE_HEX), trimmed).otherwise(end)


def _brackets(lead: Column, tail: Column, opening: str, closing: str) -> Column:
    return (lead == F.lit(opening)) & (tail == F.lit(closing))


def _is_array_text(payload: Column) -> Column:
    return _brackets(first_char(payload), last_char(payload), OPEN_ARRAY, CLOSE_ARRAY)


def _is_object_text(payload: Column) -> Column:
    return _brackets(first_char(payload), last_char(payload), OPEN_OBJECT, CLOSE_OBJECT)


def _looks_nested(value: Column) -> Column:
    """Whether a decoded text may be the spelling of a JSON object or array: quoted text can look the same."""
    return F.coalesce(F.substring(value, 1, 1).isin("{", "["), F.lit(False))


def _any_nested(values: Sequence[Column]) -> Column:
    return reduce(Column.__or__, map(_looks_nested, values), F.lit(False))


def _fields_as(names: Iterable[str], kind: DataType) -> StructType:
    """Fields ``names``, all read as ``kind``; a value of another kind is null then."""
    return StructType([StructField(n, kind) for n in names])


def decode_trips(
    df: DataFrame,
    layout: str = "any",
    value: str = "value",
    keep: tuple[str, ...] = (),
    schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Decode JSON trip payloads into the fields of ``schema`` (the 24 declared ones).

    ``layout`` is ``"object"``, ``"positional"`` or ``"any"`` (each payload by
    its own shape). Payloads of another shape decode to all-null rows, so the
    row count never changes. A value that is none of its field's type is null,
    an object or array in a text field included. Columns named in ``keep`` are
    carried in front.

    Each payload is parsed in its own projection, and the fields are read from
    the parsed value; with ``any`` the first character picks the
    one parser that runs.
    """
    if layout not in (*LAYOUTS, "any"):
        raise ValueError(f"unknown layout {layout!r}; expected 'object', 'positional' or 'any'")
    kept = [F.col(c) for c in keep]
    object_schema = parse_schema(schema)
    # The payload's edge bytes are computed once, as columns.
    raw = F.col(value)
    df = df.select(*kept, payload_text(value).alias("_text"), first_char(raw).alias("_lead"), last_char(raw).alias("_tail"))
    df = df.withColumn("_whole", is_one_document(F.col("_text")))
    text, lead, tail, whole = F.col("_text"), F.col("_lead"), F.col("_tail"), F.col("_whole")
    as_object = F.when(whole & _brackets(lead, tail, OPEN_OBJECT, CLOSE_OBJECT), F.from_json(text, object_schema))
    as_array = F.when(whole & _brackets(lead, tail, OPEN_ARRAY, CLOSE_ARRAY), F.from_json(text, "array<string>"))
    if layout == "object":
        parsed = [as_object.alias("_object"), F.lit(None).cast("array<string>").alias("_elements")]
    elif layout == "positional":
        parsed = [F.lit(None).cast(object_schema).alias("_object"), as_array.alias("_elements")]
    else:
        parsed = [as_object.alias("_object"), as_array.alias("_elements")]
    staged = df.select(*kept, *parsed, _brackets(lead, tail, OPEN_ARRAY, CLOSE_ARRAY).alias("_is_array"), "_text")
    full = F.when(F.size("_elements") == len(schema.fields), F.col("_elements"))
    # An object or array is no text. Payloads with a text that looks like one are parsed again for its kind.
    texts = {f.name: i for i, f in enumerate(schema.fields) if isinstance(f.dataType, StringType)}
    in_object = _any_nested([F.col("_object").getField(n) for n in texts])
    in_array = _any_nested([full.getItem(i) for i in texts.values()])
    kinds = F.transform(F.from_json("_text", "array<variant>"), F.schema_of_variant)
    staged = staged.withColumns(
        {
            "_maps": F.when(in_object, F.from_json("_text", _fields_as(texts, MapType(StringType(), StringType())))),
            "_lists": F.when(in_object, F.from_json("_text", _fields_as(texts, ArrayType(StringType())))),
            "_kinds": F.when(in_array, kinds),
        }
    )
    fields = []
    for index, field in enumerate(schema.fields):
        from_object = F.col("_object").getField(field.name)
        element = full.getItem(index)
        if isinstance(field.dataType, TimestampNTZType):
            from_object, from_array = time_from_text(from_object), time_from_element(element)
        elif isinstance(field.dataType, DateType):
            from_object = from_object.try_cast(DateType())
            from_array = time_from_element(element).cast(DateType())
        elif isinstance(field.dataType, StringType):
            nested = F.col("_maps").getField(field.name).isNotNull() | F.col("_lists").getField(field.name).isNotNull()
            from_object = F.when(~(_looks_nested(from_object) & nested), from_object)
            from_array = F.when(~_looks_nested(element) | (F.get("_kinds", F.lit(index)) == "STRING"), element)
        else:
            from_array = element.try_cast(field.dataType)
        if layout == "object":
            chosen = from_object
        elif layout == "positional":
            chosen = from_array
        else:
            # Only the branch of the payload's own layout is evaluated.
            chosen = F.when(F.col("_is_array"), from_array).otherwise(from_object)
        fields.append(chosen.alias(field.name))
    return staged.select(*kept, *fields)


def payload_class(value: str | Column = "value") -> Column:
    """Validity class of a payload, first that applies.

    ``null_value``, ``empty`` (zero bytes or white space), ``not_json``,
    ``wrong_shape`` (neither an object nor a 24-element array), ``no_fields``
    (an object with none of the declared names), else ``object_layout`` or
    ``array_layout``.
    """
    col = F.col(value) if isinstance(value, str) else value
    text = payload_text(col)
    lead, tail = first_char(col), last_char(col)
    return _class_of(col, text, lead, is_one_document(text), _object_keys(text, lead, tail), _array_length(text, lead, tail))


def _object_keys(text: Column, lead: Column, tail: Column) -> Column:
    """Top-level keys of an object payload; null for any other payload."""
    return F.when(_brackets(lead, tail, OPEN_OBJECT, CLOSE_OBJECT), F.json_object_keys(text))


def _array_length(text: Column, lead: Column, tail: Column) -> Column:
    """Length of an array payload; null for any other payload."""
    return F.when(_brackets(lead, tail, OPEN_ARRAY, CLOSE_ARRAY), F.json_array_length(text))


def _class_of(
    col: Column, text: Column, lead: Column, whole: Column, keys: Column, array_length: Column, fields: Sequence[str] = TRIP_FIELDS
) -> Column:
    declared = F.array(*[F.lit(n) for n in fields])
    # Blank: nothing left after JSON white space, or other white space only.
    blank = (lead == F.lit("")) | (lead.isin("0C", "0B") & text.rlike(r"^\s*$"))
    return (
        F.when(col.isNull(), F.lit(CLASS_NULL))
        .when(blank, F.lit(CLASS_EMPTY))
        .when(~whole, F.lit(CLASS_NOT_JSON))
        .when(keys.isNotNull(), F.when(F.arrays_overlap(keys, declared), F.lit(CLASS_OBJECT)).otherwise(F.lit(CLASS_NO_FIELDS)))
        .when(array_length == len(fields), F.lit(CLASS_ARRAY))
        .otherwise(F.lit(CLASS_WRONG_SHAPE))
    )


def classify_payloads(
    df: DataFrame, value: str = "value", output: str = "class", fields: Sequence[str] = TRIP_FIELDS
) -> DataFrame:
    """``df`` plus column ``output``: the payload's validity class (see :func:`payload_class`) for trips of ``fields``.

    The text and its bracket characters are computed once, in their own
    projection, and each parser runs only for payloads of its shape.
    """
    text, lead, tail = F.col("_text"), F.col("_lead"), F.col("_tail")
    staged = df.withColumn("_text", payload_text(value))
    staged = staged.withColumns({"_lead": first_char(F.col(value)), "_tail": last_char(F.col(value))})
    staged = staged.withColumn("_whole", is_one_document(text))
    staged = staged.withColumns({"_keys": _object_keys(text, lead, tail), "_length": _array_length(text, lead, tail)})
    parsed = (F.col("_whole"), F.col("_keys"), F.col("_length"))
    classified = staged.withColumn(output, _class_of(F.col(value), text, lead, *parsed, fields))
    return classified.drop("_text", "_lead", "_tail", "_whole", "_keys", "_length")


def raw_text(value: str | Column = "value") -> Column:
    """Payload as UTF-8 text with invalid bytes replaced; null stays null."""
    return F.make_valid_utf8(payload_text(value))


# Time format of encoded messages: microseconds, no zone.
ENCODED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_trips(df: DataFrame, layout: str = "object") -> DataFrame:
    """Encode each trip as a UTF-8 JSON message in column ``value`` (binary).

    ``object`` writes one object with the 24 declared keys in declared order,
    nulls included; ``positional`` writes the 24 values as an array. Times are
    ISO text with six fraction digits and no zone; decimals keep two places.
    """
    if layout == "object":
        body = F.to_json(
            F.struct(*[F.col(n) for n in TRIP_FIELDS]),
            {"timestampNTZFormat": ENCODED_TIME_FORMAT, "ignoreNullFields": "false"},
        )
    elif layout == "positional":
        parts = []
        for name in TRIP_FIELDS:
            one = F.to_json(
                F.struct(F.col(name).alias("v")),
                {"timestampNTZFormat": ENCODED_TIME_FORMAT, "ignoreNullFields": "false"},
            )
            # ``{"v":<json>}`` -> ``<json>``
            parts.append(F.regexp_extract(one, r'(?s)^\{"v":(.*)\}$', 1))
        body = F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
    else:
        raise ValueError(f"unknown layout {layout!r}; expected 'object' or 'positional'")
    return df.select(F.encode(body, "UTF-8").alias("value"))


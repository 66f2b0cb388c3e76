"""JSON decoding expressions.

All decoding is done by ``from_json`` with a fixed schema in permissive mode:
a malformed value becomes NULL instead of failing the task, and a field of the
wrong type becomes NULL while the rest of the object is kept.  Validity rules
are therefore plain column predicates, which lets a job split good rows from
rejected rows without dropping a whole batch.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.schemas import CREATED_AT_FORMAT, POST
from tagpulse.functions.text import let

# Standard JSON only: Spark also accepts 'single quotes' and bare NaN unless told not to.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Enough of a schema to learn whether a text is one object.
NO_FIELDS = T.StructType([T.StructField("id", T.StringType())])

# First characters of numbers, objects and arrays, which a string field may have been given.
NOT_TEXT = [ord(c) for c in "-0123456789[{"]

# Quarantine reasons for stream lines.
REASON_BLANK = "blank"
REASON_MALFORMED = "malformed"
REASON_NO_ID = "no_id"


def parse_post(line: Column, schema=POST) -> Column:
    """Parse a line that is exactly one JSON object; NULL for any other line.

    Spark's parser ignores text after the value it has read.  The line is
    therefore read as the first of two array elements.  The second one holds
    the line's own hash, so it is only found in its place if the line ends
    where its object does.  A field of the wrong type becomes NULL and the rest
    of the object is kept.
    """
    if "id" not in schema.names:
        schema = T.StructType([*schema.fields, T.StructField("id", T.LongType())])
    end = F.xxhash64(line).cast("string")
    framed = F.concat(F.lit('{"line":['), line, F.lit(',{"id":'), end, F.lit("}]}"))
    parsed = F.from_json(framed, T.StructType([T.StructField("line", T.ArrayType(schema))]), STRICT)["line"]
    whole = lambda p: (F.size(p["line"]) == 2) & (p["line"][1]["id"].cast("string") == p["end"])
    return let(F.struct(parsed.alias("line"), end.alias("end")), lambda p: F.when(whole(p), p["line"][0]))


def _texts(value: Column, schema: T.StructType) -> list[Column]:
    """The string fields of ``value`` that are not inside arrays."""
    found: list[Column] = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            found += _texts(value[field.name], field.dataType)
        elif isinstance(field.dataType, T.StringType):
            found.append(value[field.name])
    return found


def _retyped(value: Column, raw: Column, schema: T.StructType, path: str = "$") -> Column:
    """``value`` built anew, with NULL for strings that are none in the parsed JSON ``raw``."""
    fields = []
    for field in schema.fields:
        kept, at = value[field.name], f"{path}.{field.name}"
        if isinstance(field.dataType, T.StructType):
            kept = _retyped(kept, raw, field.dataType, at)
        elif isinstance(field.dataType, T.StringType):
            kept = F.when(F.schema_of_variant(F.try_variant_get(raw, at, "variant")) == "STRING", kept)
        fields.append(kept.alias(field.name))
    return F.when(value.isNotNull(), F.struct(*fields))


def only_texts(post: Column, line: Column, schema: T.StructType) -> Column:
    """``post`` with NULL for string fields whose JSON value is not a string.

    Spark's parser turns such values into their JSON text.  Only the few posts
    with a text that looks like one are read again, to learn its type.  Texts
    inside arrays are left as they are.
    """
    if not _texts(post, schema):
        return post

    def checked(p: Column) -> Column:
        doubtful = reduce(or_, (F.coalesce(F.ascii(text).isin(NOT_TEXT) | text.isin("true", "false"), F.lit(False)) for text in _texts(p, schema)))
        return F.when(doubtful, let(F.try_parse_json(line), lambda raw: _retyped(p, raw, schema))).otherwise(p)

    return let(post, checked)


def is_valid_post(post: Column) -> Column:
    """A line is a valid post when it parses as one JSON object with an integer id."""
    return post["id"].isNotNull()


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object; NULL when it is NULL."""
    return F.when(text.isNotNull(), parse_post(text, NO_FIELDS).isNotNull())


def reject_reason(line: Column, post: Column) -> Column:
    """Why a stream line is not a usable post; NULL for valid posts."""
    return (
        F.when(line.isNull() | line.rlike(r"^\s*$"), F.lit(REASON_BLANK))
        .when(post.isNull(), F.lit(REASON_MALFORMED))
        .when(~is_valid_post(post), F.lit(REASON_NO_ID))
    )


def parse_created_at(created_at: Column) -> Column:
    """Read the API's creation time ``EEE MMM dd HH:mm:ss Z yyyy``; NULL otherwise.

    Spark's parser does not accept day-of-week fields, so the weekday is checked
    by shape and the rest is parsed.
    """
    fmt_rest = CREATED_AT_FORMAT[4:]
    return F.when(
        created_at.rlike(r"^[A-Za-z]{3} "),
        F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(fmt_rest)),
    )


def tag_texts(hashtags_text: Column) -> Column:
    """``hashtags[].text`` with NULL elements and NULL texts removed."""
    return F.filter(hashtags_text, lambda t: t.isNotNull())


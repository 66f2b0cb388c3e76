"""Fixed schemas of the post stream, the stored archives and derived rows.

Posts are parsed with one explicit, fully nullable schema instead of schema
inference, so every batch of a stream has the same columns and a missing field
is a NULL rather than an analysis error.  ``prune`` narrows a schema to the
fields a job reads, so the parser builds only those values.
"""

from pyspark.sql import types as T

TAG_LIST = T.StructType([T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())])))])

USER = T.StructType([T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())])

EXTENDED = T.StructType([T.StructField("full_text", T.StringType()), T.StructField("entities", TAG_LIST)])

ORIGINAL = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", USER),
        T.StructField("lang", T.StringType()),
        T.StructField("quote_count", T.LongType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("entities", TAG_LIST),
        T.StructField("extended_tweet", EXTENDED),
    ]
)

QUOTED = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("user", USER)]
)

POST = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", USER),
        T.StructField("lang", T.StringType()),
        T.StructField("is_quote_status", T.BooleanType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("entities", TAG_LIST),
        T.StructField("extended_tweet", EXTENDED),
        T.StructField("retweeted_status", ORIGINAL),
        T.StructField("quoted_status", QUOTED),
    ]
)

# Parts of a post that an archive stores as JSON text.
JSON_PARTS = ("entities", "retweeted_status", "quoted_status", "extended_entities", "extended_tweet")

# The JSON text of these parts, whatever their type.
PARTS_AS_TEXT = T.StructType([T.StructField(name, T.StringType()) for name in JSON_PARTS])

# The other fields that an archive stores, and which of the parts are objects.
POST_AS_STORED = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
        T.StructField("lang", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("is_quote_status", T.BooleanType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        *[T.StructField(name, T.StructType([T.StructField("_", T.BooleanType())])) for name in JSON_PARTS],
    ]
)

# The raw stream as received: one line per row.
POST_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Stored archive rows: nested parts are JSON strings; partitioned by local date and hour.
STORED_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("retweeted", T.BooleanType()),
        T.StructField("reply_status", T.BooleanType()),
        T.StructField("is_quote_status", T.BooleanType()),
        T.StructField("media_status", T.BooleanType()),
        T.StructField("entities", T.StringType()),
        T.StructField("retweeted_status", T.StringType()),
        T.StructField("quoted_status", T.StringType()),
        T.StructField("extended_entities", T.StringType()),
        T.StructField("extended_tweet", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Engagement counters of a retweeted original, read from its JSON.
ENGAGEMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("quote_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
    ]
)

ORIGINAL_TAGS = T.StructType([T.StructField("entities", TAG_LIST)])

SNAPSHOT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)

# The creation-time format the post API writes, e.g. "Fri Jun 20 14:49:58 +0000 2025".
CREATED_AT_FORMAT = "EEE MMM dd HH:mm:ss Z yyyy"


def prune(schema: T.StructType, paths) -> T.StructType:
    """Keep only the fields named by dotted ``paths`` (a path keeps its whole subtree).

    Parsing JSON into a narrow schema builds only the values a job reads.
    """
    tree: dict = {}
    for p in paths:
        node = tree
        parts = p.split(".")
        for i, part in enumerate(parts):
            if node is None:
                break
            if i == len(parts) - 1:
                node[part] = None
            else:
                node = node.setdefault(part, {}) if node.get(part, {}) is not None else None

    def walk(st: T.StructType, sub: dict) -> T.StructType:
        fields = []
        for f in st.fields:
            if f.name not in sub:
                continue
            want = sub[f.name]
            dt = f.dataType
            if want is not None:
                if isinstance(dt, T.StructType):
                    dt = walk(dt, want)
                elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
                    dt = T.ArrayType(walk(dt.elementType, want), dt.containsNull)
            fields.append(T.StructField(f.name, dt, f.nullable))
        return T.StructType(fields)

    return walk(schema, tree)

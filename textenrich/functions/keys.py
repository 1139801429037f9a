"""Row-key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key() -> Column:
    """A random version-4 UUID in lower-case 8-4-4-4-12 form.

    Spark draws it per row and again in each new plan, so write the rows once and
    read them back before using the keys twice.
    """
    return F.expr("uuid()")


def drawn_key(draw: str, row_id: Column) -> Column:
    """A UUID of the same form for each distinct ``row_id``.

    ``draw`` is a random text, one for each run.  Equal arguments give equal keys, so
    rows can be computed again without drawing new keys.
    """
    h = F.md5(F.concat(F.lit(draw), row_id.cast("string")))
    variant = F.substring(F.lit("89ab"), F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 1, F.lit(1))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3))]
    return F.concat_ws("-", *parts, F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def _field_part(field: Column) -> Column:
    # 'N' for null, else 'S', the UTF-8 byte length, ':' and the text itself.
    return F.when(field.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("S"), F.octet_length(field).cast("string"), F.lit(":"), field)
    )


def content_key(*fields: Column) -> Column:
    """Lower-case hex SHA-256 of the length-prefixed fields.

    Equal records share a key; records that differ in any field, including
    null versus empty, get different keys.
    """
    return F.sha2(F.concat(*[_field_part(f) for f in fields]), 256)
